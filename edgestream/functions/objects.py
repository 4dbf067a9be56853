"""JSON texts that must be exactly one object."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"
END = "_end"
STRICT = {"columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE", "allowSingleQuotes": "false",
          "allowNonNumericNumbers": "false"}


def _as_list(value: Column, schema: T.StructType) -> Column:
    """The text read as the only item of a list, followed by a list with a hash of the text.

    Spark stops reading where a value ends, whatever comes after it.  A text that closes the list
    early, or adds to it, can't hold its own hash, so such texts show.
    """
    item = T.StructType([*schema.fields, T.StructField(END, T.StringType())])
    whole = T.StructType([T.StructField("items", T.ArrayType(T.ArrayType(item))), T.StructField(CORRUPT, T.StringType())])
    text = F.concat(F.lit('{"items":[['), value, F.lit(f'],[{{"{END}":"'), F.xxhash64(value).cast("string"), F.lit('"}]]}'))
    return F.struct(F.from_json(text, whole, STRICT).alias("read"), F.xxhash64(value).cast("string").alias("hash"))


def _only(parsed: Column, schema: T.StructType) -> Column:
    lists = parsed["read"]["items"]
    first, last = F.get(lists, 0), F.get(lists, 1)
    whole = (parsed["read"][CORRUPT].isNull() & (F.size(lists) == 2) & (F.size(first) == 1) & (F.size(last) == 1)
             & (F.get(last, 0)[END] == parsed["hash"]))
    item = F.get(first, 0)
    return F.when(whole & item.isNotNull(), F.struct(*[item[f.name].alias(f.name) for f in schema.fields]))


def one_object(value: Column, schema: T.StructType) -> Column:
    """The object that a text holds; null if it isn't exactly one that fits the schema."""
    return _only(_as_list(value, schema), schema)


def with_object(df: DataFrame, name: str, value: str, schema: T.StructType) -> DataFrame:
    """Add ``one_object`` of column ``value``, parsed once.

    The parsed text comes out of a generator, so that later filters on it aren't evaluated
    below, where each would parse the text again.
    """
    parsed = F.inline(F.array(F.struct(_as_list(F.col(value), schema).alias(name))))
    return df.select("*", parsed).withColumn(name, _only(F.col(name), schema))
