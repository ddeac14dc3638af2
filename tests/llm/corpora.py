"""Small corpora made up for tests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"

PROSE = (
    "The harbour was quiet when the first boats came back, and nobody on the pier spoke. "
    "Nets were spread over the stones to dry, smelling of salt; gulls walked between them. "
    "Later the market opened, prices were called out twice, and baskets changed hands quickly.\n"
    "By noon the square had emptied again. Only the clock kept talking to the shutters."
)


def documents(spark: SparkSession, texts: dict[int, str | None]) -> DataFrame:
    rows = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA)


def odd_documents(spark: SparkSession) -> DataFrame:
    """Nulls in every column, empty and very long texts, repeated rows, and columns with the names
    that operators use inside."""
    long_text = " ".join(f"w{i * i % 977}x{i % 31}" for i in range(30_000))
    rows = [
        (1, PROSE, "en", "a", 1), (2, None, None, None, None), (3, "", "en", "a", 0),
        (4, " \n\t ", "xx", None, 4), (5, long_text, "en", "b", None), (6, PROSE, None, "b", 1),
        (7, "x" * 50_000, "en", "c", 50_000), (8, "one", "en", "c", 3), (8, "one", "en", "c", 3),
        (None, PROSE, "en", "a", 1), (9, "İ Σ é́   漢字 😀 \x00", "en", "a", 9),
    ]
    docs = spark.createDataFrame(rows, SCHEMA)
    for name in ("key", "size", "hash", "row", "words", "score", "repeated", "gram", "kept", "a", "u"):
        docs = docs.withColumn(name, F.lit("clash"))
    return docs
