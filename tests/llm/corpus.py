"""Small synthetic corpora for the tests."""

import random

import pyarrow as pa

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Names that the operators use for their own intermediate columns.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "count",
    "digest",
    "node",
    "bytes",
    "draw",
    "place",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t\r\x0b\x0c",
    "x",
    "\x00",
    "é😀\u2028\xa0中",
    "\ufeffmark",
    "1 2 3",
]

SYLLABLES = {
    "en": "th er on an re he in ed nd ing".split(),
    "de": "ung keit sch ein ver ü ö ß ach lich".split(),
    "ru": "по ст ов ни ра ко ен ть ый ая".split(),
}


def generate_text(seed: int, num_words: int, lang: str = "en") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_documents(spark, rows, partitions: int = 3):
    """Build a DataFrame from ``(doc_id, text[, lang[, source]])`` tuples.

    ``CONFLICTING_COLUMNS`` are appended to expose column name collisions.
    """
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array([name] * len(table), pa.string()))
    return spark.createDataFrame(table).repartition(partitions)


def make_numbered_documents(spark, texts):
    return make_documents(spark, enumerate(texts))


def collect_sorted_by_id(df) -> list:
    return sorted(df.collect(), key=lambda row: row.doc_id)


def uses_python_udf(df) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(marker in plan for marker in ("Python", "Pandas", "InArrow"))
