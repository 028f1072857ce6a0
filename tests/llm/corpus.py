"""Small test corpora. All text is synthetic, including the corrupted and offensive samples."""

import random

import pyarrow as pa
from pyspark.sql.functions import lit

SYLLABLES = {
    "aa": "ka ri to mu ne sa lo pi".split(),
    "bb": "sch ung ei ach ter ök pf end".split(),
    "cc": "жа ло ми ну ре ск ов ть".split(),
}

# Column names that the operators use internally.
COLLIDING_COLUMNS = """block bucket component count counts digest fold gram host ids kept label length part
    rank row rule score share sketch start verdict""".split()


def words(seed, count, syllables=SYLLABLES["aa"]):
    rng = random.Random(seed)
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(seed, count, syllables=SYLLABLES["aa"]):
    return " ".join(words(seed, count, syllables))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "x",
    "12 34 !!",
    "it's  WE'LL\n\n 'r 're \u00a0 a\u2003 é \u0085 b \x1c c\x00d ",
    "😀👩‍👩‍👧 漢字かな ΟΔΟΣ İz e\u0301 \u0301x ~ a~b",
    "<|endoftext|> <|startoftext|>",
    "a" * 3000 + " " * 700 + "=" * 1500,
    generate_text("long", 30_000),
]


def create_documents_df(spark, texts, ids=None, **columns):
    """Create a documents DataFrame that includes `COLLIDING_COLUMNS`; ids default to 0..n-1."""
    ids = range(len(texts)) if ids is None else ids
    base_columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    extra_columns = {
        name: pa.array(values, pa.string()) for name, values in columns.items()
    }
    return with_colliding_columns(
        spark.createDataFrame(pa.table(base_columns | extra_columns))
    )


def create_labels_df(spark, label_column, pairs):
    ids, values = zip(*pairs) if pairs else ((), ())
    table = pa.table(
        {
            "doc_id": pa.array(ids, pa.int64()),
            label_column: pa.array(values, pa.int32()),
        }
    )
    return with_colliding_columns(spark.createDataFrame(table))


def create_pages_df(spark, urls, htmls=None, ids=None):
    columns = {
        "page_id": pa.array(range(len(urls)) if ids is None else ids, pa.int64()),
        "url": pa.array(urls, pa.string()),
        "html": pa.array(htmls or [None] * len(urls), pa.string()),
    }
    return with_colliding_columns(spark.createDataFrame(pa.table(columns)))


def with_colliding_columns(df):
    return df.withColumns({name: lit("mine") for name in COLLIDING_COLUMNS})
