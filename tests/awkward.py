"""Small input tables covering edge cases. All names, counts and corrupted text are synthetic."""

import random
from datetime import date, datetime, timedelta
from itertools import count
from math import inf, nan

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from panelcast.sources.tables import SCHEMAS

WEEK = timedelta(weeks=1)
LAST_MONDAY = date(2022, 2, 21)
MAX_INT32 = 2**31 - 1

CELLS = [
    *(
        " 12 ",
        "1,234",
        "-3",
        "1e3",
        "2.5",
        "7.",
        ".5",
        "+4",
        "-0",
        "1..5",
        "\t7\xa0",
        "\x857\x85",
    ),
    *(
        "..",
        " .. ",
        ",",
        ".,.",
        "",
        " ",
        "...",
        "....",
        "<5",
        "nan",
        "NaN",
        "inf",
        "Infinity",
    ),
    *(
        "1d",
        "1f",
        "0x1p3",
        "1_000",
        "1 204",
        "1e999",
        "1e",
        "e1",
        ".",
        "-",
        "1\n2",
        ".. 5",
        "\x1f5",
    ),
    *('say "hi", ok', "back\\slash", "x" * 20_000, '"' * 3_000),
]
UNICODE_CELLS = [
    None,
    "\u20039\u3000",
    "\u200b9",
    "\u0663\u0664",
    "\uff11\uff12",
    "\u22125",
]
LABELS = [
    *(
        "01-03-2020",
        "1-3-2020",
        " 02-03-2020\xa0",
        "29-02-2020",
        "8-3-2020\n",
        "31-12-1969",
    ),
    *(
        "31-02-2020",
        "29-02-2021",
        "00-01-2020",
        "01-13-2020",
        "01-01-0000",
        "01/03/2020",
    ),
    *("2020-03-01", "01-03-20", "01-03-2020*", "001-03-2020", "Week 3", "", None),
]

# Maps county ID to (name, differencing order, whether it is selected for tuning).
NAMED_COUNTIES = {
    1: ("Ash, Old Town", 1, True),
    2: ('The "Fen"', 2, False),
    3: ("Two\nLines", None, None),
    4: ("Br\xe9_east_diff_1", 3, False),
    5: (" padded ", 2, True),
    6: ("", 1, False),
    7: ("Carriage\r\nReturn", 2, False),
    8: ("\u0141\xf3d\u017a", 1, False),
}


def make_random_walk(rng, weeks, start=200):
    values = [start]
    while len(values) < weeks:
        values.append(values[-1] + rng.randint(-30, 32))
    return values


def make_arrival_time(week, rng):
    delay = timedelta(days=rng.choice([7, 8, 9, 10, 60]), hours=rng.choice([0, 5, 23]))
    return datetime(week.year, week.month, week.day) + delay


def make_reports(rng):
    series = {i: make_random_walk(rng, 40) for i in range(1, 9)}
    lengths = (1, 2, 3, 4, 5, 9, 10, 11, 12, 13, 15, 16, 17, 21, 22, 23)
    series |= {
        base + n: make_random_walk(rng, n) for base in (100, 200) for n in lengths
    }
    series |= {
        -7: [5] * 30,
        10: [None] * 30,
        11: [t * (t + 3) // 2 for t in range(30)],
        12: [0] * 25 + [3, 0, 0, 1, 0],
        13: [300 - 11 * t + t % 3 for t in range(30)],
        14: [t % 2 * 10 for t in range(30)],
        15: [10**7 + 1_000 * y for y in make_random_walk(rng, 30)],
        16: make_random_walk(rng, 70),
        17: make_random_walk(rng, 30),
    }
    ids, rows = count(-50), []
    for county, values in series.items():
        last_week = date(1970, 3, 2) if county == 17 else LAST_MONDAY
        for t, y in enumerate(values):
            week = last_week - (len(values) - 1 - t) * WEEK
            if (county == 2 and t % 7 == 3) or (county == 16 and 5 < t < 45):
                continue
            revisions = 30 if county == 1 else rng.choice([0, 0, 0, 1, 2])
            for cases in [*rng.choices([1, 999, None, y], k=revisions), y]:
                deaths = None if county % 5 == 0 else rng.randint(0, 6)
                day = week + timedelta(rng.randrange(7))
                rows.append(
                    (
                        next(ids),
                        county,
                        day,
                        cases,
                        deaths,
                        None,
                        make_arrival_time(week, rng),
                    )
                )
    return rows


def counties():
    rows = [
        (i, 1 + i // 7, name, d, tune, tune)
        for i, (name, d, tune) in NAMED_COUNTIES.items()
    ]
    rows += [(i, 3, f"County {i}", i // 100, False, False) for i in range(101, 224)]
    rows += [(i, -4, f"County {i}", 1, False, False) for i in (-7, 11, 12, 13, 14, 15)]
    return rows + [(17, 5, "Early", 1, False, False), (900, 1, "Flat", 1, False, True)]


def sheet(names, columns, line_ending="\n", labels=None):
    def escape_field(text):
        text = str(text)
        return (
            '"' + text.replace('"', '""') + '"' if set(text) & set(',"\r\n') else text
        )

    default_labels = [
        f"{date(2020, 3, 8) + t * WEEK:%d-%m-%Y}" for t in range(len(columns[0]))
    ]
    lines = [["Week", *names], *zip(labels or default_labels, *columns)]
    return "".join(",".join(map(escape_field, line)) + line_ending for line in lines)


def sheets(rng):
    names = [NAMED_COUNTIES[i][0] for i in range(1, 7)] + ["Flat", "Square", "Square"]
    columns = [make_random_walk(rng, 24, 1000) for _ in range(6)]
    columns += [[4] * 24, [t * t for t in range(24)], [t % 5 + 0.5 for t in range(24)]]
    formatted_columns = [[f" {value:,}" for value in column] for column in columns]
    older_columns = [
        [value + t % 2 for t, value in enumerate(column[:20])] for column in columns[:3]
    ]
    ragged_csv = (
        '\n\nW,a,"b"c,d"e\n\n8-3-2020,1\n8-3-2020,1,2,3,4\r\n'
        ' \n""\n,\n1-3-2020,"5",6\\,7\n5-4-2020'
    )
    short_csv = sheet(["Short"], [make_random_walk(rng, 11)])
    editions = {
        1: [
            sheet(names[:3], older_columns),
            None,
            sheet(names, formatted_columns, "\r\n"),
            sheet(names, columns),
        ],
        2: [sheet(["Dirt"], [CELLS[::-1]]), sheet(["Dirt"], [CELLS])],
        3: [short_csv, ragged_csv],
        4: [short_csv, None],
        5: [short_csv, ""],
        6: ["Week,Only a header"],
        7: ["Week\n08-03-2020\n"],
        8: [sheet(["Labels"], [range(len(LABELS) - 1)], labels=LABELS[:-1])],
        9: [short_csv],
    }
    rows, ids = [], count(1)
    for territory, texts in editions.items():
        for kind in ("cases", "cases_dated", "deaths", "Cases"):
            for text in texts[:-1] if (territory, kind) == (1, "deaths") else texts:
                content = None if text is None else text.encode("latin-1")
                rows.append(
                    (
                        next(ids),
                        territory,
                        kind,
                        "a.csv",
                        content,
                        make_arrival_time(LAST_MONDAY, rng),
                    )
                )
    return rows


def entries(rng):
    cells = CELLS + UNICODE_CELLS
    return [
        (
            i,
            rng.randint(1, 2),
            rng.choice(["cases", "deaths", "Cases"]),
            label,
            cell,
            arrived_at,
        )
        for i, cell in enumerate(cells * 5)
        for label, arrived_at in [
            (LABELS[i % len(LABELS)], make_arrival_time(LAST_MONDAY - i * WEEK, rng))
        ]
    ]


def make_notices(rng):
    rows = []
    for i in range(500):
        week = LAST_MONDAY - rng.randrange(25) * WEEK
        offset = rng.choice(
            [timedelta(), timedelta(days=3), WEEK - timedelta(microseconds=1)]
        )
        confirmed_at = (
            None if i % 40 == 0 else datetime(week.year, week.month, week.day) + offset
        )
        county = 8 if i == 7 else rng.choice([1, 1, 1, 2, 3, 4, 5, 999, None])
        rows.append(
            (
                i,
                county,
                confirmed_at,
                rng.choice([1, 1, 5, -1, None]),
                make_arrival_time(week, rng),
            )
        )
    return rows


def make_issued_forecasts(rng):
    rows, ids = [], count()
    for county in (*range(1, 9), 10, 12, 16, 101, 999):
        for team in ("alder", "Alder", "\xe9rable"):
            for origin in (
                date(2021, 12, 6),
                date(2021, 12, 9),
                LAST_MONDAY - 2 * WEEK,
            ):
                for step in (
                    1,
                    2,
                    3,
                    4,
                    *rng.sample([-1, 0, 1, 2, 3, 5, MAX_INT32], 3),
                ):
                    value = rng.choice(
                        [200.0, 210.0, -2.5] * 12 + [None, nan, inf, -inf]
                    )
                    rows.append(
                        (
                            next(ids),
                            county,
                            team,
                            origin,
                            step,
                            value,
                            make_arrival_time(origin, rng),
                        )
                    )
    return rows


def make_scenarios():
    paths = [
        [0.5] * 4,
        [0.1] * 60,
        [-400.0],
        [],
        None,
        [None, 1.0],
        [1.0, nan, 1.0],
        [2.0, inf],
    ]
    scenarios = [
        (county, d, path)
        for county in (1, 101, 102, 999)
        for d in (0, 1, 2, 3, None)
        for path in paths
    ]
    return [(i, *scenario) for i, scenario in enumerate(scenarios)]


def settings():
    model_configs = [
        (1, "mean", 3, None, None),
        (1, "lasso", 4, 25.0, None),
        (2, "lasso", None, None, None),
        (3, "OLS", 4, None, None),
        (4, None, 2, -1.0, None),
        (5, "mean", 1, None, None),
        (6, "mean", MAX_INT32, None, None),
        (7, "mean", 0, None, None),
        (8, "ols", -MAX_INT32 - 1, None, None),
        *(
            (county, "lasso", 2, alpha, None)
            for county, alpha in ((115, nan), (116, inf), (117, 0.0))
        ),
        (-7, "arima", None, None, (2, 0, 1)),
        (10, "arima", None, None, (0, 1, 0)),
        (11, "arima", None, None, (1, 2, 1)),
        (12, "arima", None, None, (0, 2, 2)),
        (15, "arima", None, None, (0, 0, 0)),
        (16, "arima", None, None, (9, 2, 2)),
        (17, "arima", None, None, (1, 0, 1)),
        (111, "arima", None, None, (1, 1, 0)),
        (121, "arima", None, None, None),
        (122, "arima", None, None, (1, None, 0)),
        (123, "arima", None, None, (10, 1, 0)),
        (223, "arima", None, None, (2, 0, 0)),
        (999, "arima", None, None, (1, 1, 1)),
    ]
    return [(i, *row, datetime(2022, 1, 1)) for i, row in enumerate(model_configs)]


def make_sales_tables(rng):
    days = [datetime(2021, 1, 6) + timedelta(day) for day in range(200)] + [None]
    quantities = [1.0, 2.5, 7.0, 11.0, None, nan, inf]
    return {
        "nation": [
            (0, "Avel"),
            (1, "Brume"),
            (2, "Without orders"),
            (3, "Also without"),
        ],
        "customer": [(1, 0), (2, 0), (3, 1), (4, None), (5, 77)],
        "orders": [
            (rng.choice([1, 2, 3, 3, 4, 5, 6, None]), rng.choice(days))
            for _ in range(900)
        ],
        "lineitem": [(3, 4.0, days[50])]
        + [
            (rng.choice([1, 2, None]), rng.choice(quantities), rng.choice(days))
            for _ in range(500)
        ],
    }


def make_edge_case_tables():
    rng = random.Random(5)
    event_tables = {
        "weekly_counts": make_reports(rng),
        "count_sheets": sheets(rng),
        "cell_entries": entries(rng),
        "case_notices": make_notices(rng),
        "issued_forecasts": make_issued_forecasts(rng),
    }
    for rows in event_tables.values():
        rows += rng.choices(rows, k=len(rows) // 5)
        rng.shuffle(rows)
    static_tables = {
        "counties": counties(),
        "change_scenarios": make_scenarios(),
        "county_settings": settings(),
    }
    return event_tables | static_tables | make_sales_tables(rng)


def make_single_sheet_tables(**columns):
    """Build input tables with one ``cases`` sheet and one ``cases_dated`` sheet.

    Every county is selected for tuning, and a county named ``Twice`` has differencing order 2.
    """
    content = sheet(list(columns), list(columns.values())).encode("latin-1")
    kinds = enumerate(["cases", "cases_dated"])
    return {
        "count_sheets": [
            (i, 1, kind, "a.csv", content, datetime(2022, 1, 1)) for i, kind in kinds
        ],
        "counties": [
            (i, 1, name, 1 + (name == "Twice"), True, True)
            for i, name in enumerate(columns)
        ],
    }


def write_tables(spark, folder, tables):
    """Write every input table as Parquet, leaving those missing from ``tables`` empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(spark.createDataFrame([], ddl).schema)
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(pa.Table.from_pylist(rows, schema), f"{folder}/{name}.parquet")
    return str(folder)
