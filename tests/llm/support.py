"""Helpers for the corpus tests. All texts are synthetic."""

from random import Random

from pyspark.sql import functions as F

from tests.support import create_df

# Column names that the operators use internally, and names that need quoting.
CONFLICTING_COLUMNS = (
    "row doc variant id _salt digest spans anchors score predicted fingerprint n_words kept "
    "hit_words token_ids licences draw bucket index position count first shard slot host path rule "
    "basket lines content original a.b `c`"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "ÉCOLE école Straße 漢字 🙂 a\u00a0b\u2003c \x00 \x1f_",
    "  two\r\nlines  \n\n  two\r\n",
    "x" * 5000,
    "ha " * 300,
]


def generate_text(seed, num_words, vocabulary=5000):
    """Generate random text that shares no long n-gram with text from another seed."""
    rng = Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def documents(spark, texts):
    """Create a multi-partition documents DataFrame with sequential ids starting at 0."""
    return create_documents_df_with_ids(spark, enumerate(texts))


def create_documents_df_with_ids(spark, rows):
    return create_df(spark, "doc_id long, text string", list(rows)).repartition(3)


def labels(spark, values):
    return create_df(spark, "doc_id long, label int", list(enumerate(values)))


def with_conflicting_columns(df):
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def assert_columns_preserved(row, overwritten_columns=()):
    """Assert that each conflicting column appears once and is unchanged unless overwritten."""
    assert len(set(row.__fields__)) == len(row)
    assert [
        name
        for name in CONFLICTING_COLUMNS
        if row[name] != name and name not in overwritten_columns
    ] == []


def collect_sorted(df, key="doc_id"):
    return sorted(df.collect(), key=lambda row: (row[key] is None, row[key]))


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def generate_labelled_texts(count, seed=0):
    """Yield (text, label) pairs: every fourth is corrupted in one of three ways (0), the rest clean (1)."""
    corruptions = [
        lambda words: [word + "$$$" for word in words],
        lambda words: [word.upper() + "!!" for word in words],
        lambda words: [word for word in words[:8] for _ in range(len(words) // 8)],
    ]
    for n in range(count):
        words = generate_text(f"{seed}:{n}", 60 + n % 90, vocabulary=400).split()
        yield (
            (" ".join(words), 1) if n % 4 else (" ".join(corruptions[n % 3](words)), 0)
        )
