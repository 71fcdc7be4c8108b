"""The register of expected results, and the comparison of a job's rows with them."""

import math
from collections.abc import Callable, Iterable
from typing import NamedTuple


class Expectation(NamedTuple):
    rows: Callable[..., Iterable[tuple]]
    schema: str
    n_keys: int
    tolerance: float


EXPECTED: dict[str, Expectation] = {}


def register_expectation(schema: str, n_keys: int, tolerance: float = 1e-7):
    """Register the rows of the job of the same name; its first ``n_keys`` columns are its key."""

    def register(rows):
        EXPECTED[rows.__name__] = Expectation(rows, schema, n_keys, tolerance)
        return rows

    return register


def forecasts(kind: str = "bigint") -> str:
    return ", ".join(f"forecast_{step} {kind}" for step in range(1, 5))


def collect_rows(frame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in frame.toArrow().columns)))


def schema_ddl(frame) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in frame.dtypes)


def close(found, wanted, tolerance: float) -> bool:
    if isinstance(found, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(found) == len(wanted) and all(
            close(*pair, tolerance) for pair in zip(found, wanted)
        )
    if isinstance(found, float) and wanted is not None:
        return math.isclose(found, wanted, rel_tol=tolerance, abs_tol=tolerance)
    return found == wanted


def assert_same_rows(found, wanted, n_keys: int, tolerance: float = 1e-7) -> None:
    by_key = {tuple(row[:n_keys]): row for row in found}
    wanted = {tuple(row[:n_keys]): row for row in wanted}
    assert len(by_key) == len(found), "a key is repeated"
    keys = sorted(by_key.keys() | wanted.keys())
    pairs = [(by_key.get(key), wanted.get(key)) for key in keys]
    wrong = [pair for pair in pairs if not close(*pair, tolerance)]
    assert (
        not wrong
    ), f"{len(wrong)} of {len(keys)} rows differ (found, wanted): {wrong[:3]}"
