"""Small test corpora. All text is synthetic."""

import random
import re
from itertools import product

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "kept size salt digest content row words lines counts n_words rule source_key epoch epochs turn"
    " rows copy start tokens terms labels fold sections findings score held_out first group count"
).split()

SYLLABLES = {
    "en": "th he in er an re on at en nd ing wh sh".split(),
    "de": "sch ung keit ein ich ber ge ver ä ö ü ß zu".split(),
    "fr": "eau oi que é è ç aux ment ier ou elle ê ai".split(),
    "ru": "ст но то на ен ов ни ра во ко ж ы я".split(),
}
VOCABULARY = {
    lang: [
        "".join(word) for size in (1, 2, 3) for word in product(syllables, repeat=size)
    ]
    for lang, syllables in SYLLABLES.items()
}


def generate_text(seed, n_words=120, lang="en"):
    return " ".join(random.Random(seed).choices(VOCABULARY[lang], k=n_words))


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


LONG_TEXT = generate_text("long", 150_000)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "two words",
    "12 345 !?",
    "no\xa0break space \x00 nul \x1c\x85 sep",
    "İstanbul ǅ K 🦩😀 漢字 é",
    "line\r\n\nline\r\n \nline\n",
    "x" * 70_000,
    LONG_TEXT,
    generate_text("twice"),
    generate_text("twice").upper(),
]
# The last row is duplicated, and one row has a null ID.
EDGE_CASE_ROWS = [
    (doc_id, text, [None, "en"][i % 2], [None, "a", "é"][i % 3], None)
    for i, (doc_id, text) in enumerate(
        [(None, generate_text("no id")), *enumerate(EDGE_CASE_TEXTS, start=-2)]
    )
]
EDGE_CASE_ROWS.append(EDGE_CASE_ROWS[-1])


def make_documents_df(spark, texts, partitions=3):
    rows = [(i, text, "en", "web", len(text or "")) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(partitions, "doc_id")


def to_sorted_tuples(rows):
    return sorted(map(tuple, rows), key=repr)
