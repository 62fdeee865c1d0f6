"""Product metadata: one JSON document per line of the collection export.

Lines are parsed into Spark's VARIANT type, which keeps each value's JSON type,
so a price given as the string "2.99" can be told from the number 2.99, and an
asin that is not a string can be set aside.  Lines that do not parse (empty,
blank, cut off) or are not JSON objects are not documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.numbers import decimal_text_to_double
from quire.functions.text import has_token
from quire.schemas import META_FIELDS

_NUMBER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def _json_type(v: Column, path: str) -> Column:
    """The JSON type name of the value at ``path`` (NULL when absent)."""
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def _is_number(type_name: Column) -> Column:
    return type_name.isin(*_NUMBER_TYPES) | type_name.startswith("DECIMAL")


def _string_field(v: Column, path: str) -> Column:
    return F.when(_json_type(v, path) == "STRING", F.try_variant_get(v, path, "string"))


def _price_text(v: Column) -> Column:
    """A string price as it is; a number in the shortest form that reads back as the same double."""
    t = _json_type(v, "$.price")
    return (F.when(t == "STRING", F.try_variant_get(v, "$.price", "string"))
            .when(_is_number(t), F.try_variant_get(v, "$.price", "double").cast("string")))


def _price_value(v: Column) -> Column:
    t = _json_type(v, "$.price")
    return (F.when(_is_number(t), F.try_variant_get(v, "$.price", "double"))
            .when(t == "STRING", decimal_text_to_double(F.try_variant_get(v, "$.price", "string"))))


def with_document(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Adds ``doc``: the parsed line when it is one JSON object, else NULL.

    The parser stops after the first value it can read.  Put into an array
    before an end mark, a line is one value exactly if the mark comes second.
    """
    parsed = F.try_parse_json(F.concat(F.lit("["), F.col(line_col), F.lit(',"end of line"]')))

    def document(v: Column) -> Column:
        alone = (_json_type(v, "$[1]") == "STRING") & (F.try_variant_get(v, "$[1]", "string") == "end of line") & _json_type(v, "$[2]").isNull()
        return F.when(alone & _json_type(v, "$[0]").startswith("OBJECT"), F.try_variant_get(v, "$[0]", "variant"))

    # As an array's only element the parsed line is computed once, however often it is read.
    return lines.select("*", F.explode(F.transform(F.array(parsed), document)).alias("doc"))


def documents(lines: DataFrame) -> DataFrame:
    """One row per line that is a JSON object, with the parsed ``doc``."""
    return with_document(lines).where(F.col("doc").isNotNull())


def parse_meta_lines(lines: DataFrame) -> DataFrame:
    """Every export line with its status and, for documents, the typed fields.

    status is 'blank' for empty or whitespace-only lines, 'malformed' for lines
    that are not one JSON object, else 'ok'.
    """
    parsed = with_document(lines)
    doc = F.col("doc")
    ok = doc.isNotNull()
    status = (F.when(~has_token(F.col("line")), F.lit("blank"))
              .when(ok, F.lit("ok")).otherwise(F.lit("malformed")))
    return parsed.select(
        F.col("line_no"),
        status.alias("status"),
        _string_field(doc, "$._id.$oid").alias("oid"),
        _string_field(doc, "$.asin").alias("asin"),
        _string_field(doc, "$.title").alias("title"),
        _price_value(doc).alias("price"),
        F.try_variant_get(doc, "$.categories", "array<array<string>>").alias("categories"),
        F.try_variant_get(doc, "$.related.also_bought", "array<string>").alias("also_bought"),
    )


def meta_fields(lines: DataFrame) -> DataFrame:
    """asin and price as text of every document; other fields dropped."""
    doc = F.col("doc")
    return documents(lines).select(
        _string_field(doc, "$.asin").alias("asin"),
        _price_text(doc).alias("price"),
    )


def prices(lines: DataFrame) -> DataFrame:
    """asin and numeric price (or NULL) of every document, repeats kept."""
    doc = F.col("doc")
    return documents(lines).select(
        _string_field(doc, "$.asin").alias("asin"),
        _price_value(doc).alias("price"),
    )


def write_meta_fields(fields: DataFrame, path: str) -> None:
    """Stage asin and price as JSON lines, replacing an earlier extract."""
    fields.write.mode("overwrite").json(path)


def read_meta_fields(spark: SparkSession, path: str) -> DataFrame:
    """A staged metadata extract with its declared schema."""
    return spark.read.schema(META_FIELDS).json(path)


def staged_prices(spark: SparkSession, path: str) -> DataFrame:
    """Typed prices from a staged metadata extract."""
    fields = read_meta_fields(spark, path)
    return fields.select("asin", decimal_text_to_double(F.col("price")).alias("price"))
