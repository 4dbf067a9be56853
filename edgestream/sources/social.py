"""Decode microblog activity messages into labelled edges, quarantining bad messages.

A message is one JSON object ``{id, label, remark, source, target, timestamp}`` whose
``source`` and ``target`` are vertex objects ``{id, label, ...properties}``.  The relation
and ``remark`` decide which type each endpoint has, and so which properties are kept; the
vertex label itself comes from the endpoint object.  Every field is read as text, so quoted
and bare numbers both survive, and validity is checked explicitly instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.objects import one_object, with_object
from ..functions.times import integer_text

# The six relations of the social graph.
RELATIONS = ["Author", "At", "Fans", "ReplyOf", "Mentioned", "BelongTo"]

# Properties kept for each endpoint type.
TYPE_PROPERTIES = {
    "User": ["name", "city", "gender", "age"],
    "Weibo": ["name", "agent"],
    "Comment": ["name", "agent"],
    "Tag": ["name", "desc"],
}

ENDPOINT_FIELDS = ["id", "label", "name", "city", "gender", "age", "agent", "desc"]
ENDPOINT_TYPE = T.StructType([T.StructField(n, T.StringType()) for n in ENDPOINT_FIELDS])

# One parse of the whole message, endpoints as objects.  A message whose endpoint is not an
# object does not fit this schema and is parsed again, flat, only to tell its reason.
NESTED_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType()) for n in ["id", "label", "remark"]]
    + [T.StructField("source", ENDPOINT_TYPE), T.StructField("target", ENDPOINT_TYPE)]
    + [T.StructField("timestamp", T.StringType())])
FLAT_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType()) for n in
     ["id", "label", "remark", "source", "target", "timestamp"]])

EDGE_COLUMNS = ["record_id", "edge_id", "label", "remark", "src_id", "src_label", "dst_id",
                "dst_label", "ts_ms", "seq", "props", "src_props", "dst_props"]


def _post_type(remark: Column) -> Column:
    return F.when(remark == "Weibo", F.lit("Weibo")).otherwise(F.lit("Comment"))


def endpoint_types(label: Column, remark: Column) -> tuple[Column, Column]:
    """(source type, target type) of a relation; X is Weibo when remark is exactly Weibo."""
    x = _post_type(remark)
    src = (F.when(label.isin("Fans", "Author"), F.lit("User"))
           .when(label == "ReplyOf", F.lit("Comment"))
           .when(label == "BelongTo", F.lit("Weibo"))
           .otherwise(x))
    dst = (F.when(label.isin("Fans", "At"), F.lit("User"))
           .when(label == "BelongTo", F.lit("Tag"))
           .when(label == "Mentioned", F.lit("Weibo"))
           .otherwise(x))
    return src, dst


def _typed_props(endpoint: Column, vtype: Column) -> Column:
    def pick(keys):
        m = F.map_from_arrays(F.array(*[F.lit(k) for k in keys]),
                              F.array(*[endpoint[k] for k in keys]))
        return F.map_filter(m, lambda k, v: v.isNotNull())
    out = pick(TYPE_PROPERTIES["Weibo"])
    out = F.when(vtype == "User", pick(TYPE_PROPERTIES["User"])).otherwise(out)
    return F.when(vtype == "Tag", pick(TYPE_PROPERTIES["Tag"])).otherwise(out)


def _has_id(endpoint: Column) -> Column:
    return endpoint.isNotNull() & endpoint["id"].isNotNull()


def _bad_label(label: Column) -> Column:
    return label.isNull() | ~label.isin(RELATIONS)


def decode_messages(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every message with its decoded edge columns and ``reason`` (null when valid).

    ``keep`` names further columns to carry along.  ``messages`` needs ``record_id`` and ``value``.  Reasons, first that applies:
    bad_json, bad_label, bad_endpoint, bad_time.  Each value is parsed once; only values
    that do not fit the message layout are parsed a second time to tell why.
    """
    df = with_object(messages.select("record_id", "value", *keep), "m", "value", NESTED_SCHEMA)
    misfit = F.col("m").isNull()
    flat = one_object(F.col("value"), FLAT_SCHEMA)
    misfit_reason = (F.when(flat.isNull(), F.lit("bad_json"))
                     .when(_bad_label(flat["label"]), F.lit("bad_label"))
                     .otherwise(F.lit("bad_endpoint")))
    label = F.col("m.label")
    ts_ms = integer_text(F.col("m.timestamp"))
    reason = (F.when(misfit, misfit_reason)
              .when(_bad_label(label), F.lit("bad_label"))
              .when(~(_has_id(F.col("m.source")) & _has_id(F.col("m.target"))),
                    F.lit("bad_endpoint"))
              .when(ts_ms.isNull(), F.lit("bad_time")))
    remark = F.col("m.remark")
    src_type, dst_type = endpoint_types(label, remark)
    return df.select(
        "record_id", "value", reason.alias("reason"),
        F.col("m.id").alias("edge_id"), label.alias("label"), remark.alias("remark"),
        F.col("m.source.id").alias("src_id"), F.col("m.source.label").alias("src_label"),
        F.col("m.target.id").alias("dst_id"), F.col("m.target.label").alias("dst_label"),
        ts_ms.alias("ts_ms"), F.col("record_id").alias("seq"),
        F.when(remark.isNotNull(), F.create_map(F.lit("remark"), remark))
         .otherwise(F.create_map().cast("map<string,string>")).alias("props"),
        _typed_props(F.col("m.source"), src_type).alias("src_props"),
        _typed_props(F.col("m.target"), dst_type).alias("dst_props"), *keep)


def social_edges(messages: DataFrame) -> DataFrame:
    """One edge per valid message (retries included), in the common edge layout."""
    return decode_messages(messages).filter(F.col("reason").isNull()).select(*EDGE_COLUMNS)


def social_rejects(messages: DataFrame) -> DataFrame:
    """Messages that cannot become edges, each with its first failing reason."""
    return (decode_messages(messages).filter(F.col("reason").isNotNull())
            .select("record_id", "value", "reason"))


def ingest_social(messages: DataFrame, edges_path: str | None = None,
                  rejects_path: str | None = None, strict: bool = False,
                  mode: str = "overwrite") -> tuple[DataFrame, DataFrame]:
    """Decode a batch of messages; optionally write the edges and rejects tables.

    With ``strict`` the job raises on the first bad message (lowest record id) instead of
    quarantining it.
    """
    edges, rejects = social_edges(messages), social_rejects(messages)
    if strict:
        first = rejects.agg(F.min("record_id").alias("r")).collect()[0]["r"]
        if first is not None:
            raise ValueError(f"bad social message at record {first}")
    if edges_path:
        edges.write.mode(mode).parquet(edges_path)
    if rejects_path:
        rejects.write.mode(mode).parquet(rejects_path)
    return edges, rejects
