"""Jobs about users and their posts: discussion threads, contacts, influence and property history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators import communities, influence, snapshots
from ..operators.forest import roots
from ..operators.joins import look_up
from ..operators.ordering import with_previous
from ..session import shared_dir
from . import graph, social


def vertex_key(label: Column, vertex_id: Column) -> Column:
    """One text for a (label, id) pair, different for every pair; a null label is one of its own."""
    return F.concat(F.coalesce(F.length(label).cast("string"), F.lit("")), F.lit(":"), F.coalesce(label, F.lit("")), vertex_id)


def _first_copies(spark, base_dir) -> DataFrame:
    """Decoded edges without producer retries, with keys of both ends; read several times."""
    shared_dir(spark)
    return social.dedup_social_edges(spark, base_dir).select(
        "*", vertex_key(F.col("src_label"), F.col("src_id")).alias("src"), vertex_key(F.col("dst_label"), F.col("dst_id")).alias("dst")).checkpoint()


def reply_threads(spark, base_dir) -> DataFrame:
    """Discussion threads: each root post with the posts below it, their depth, authors and time span.

    A post answers the target of its latest reply.  Posts whose answers run in a circle are in no thread.
    """
    edges = _first_copies(spark, base_dir)
    replies = edges.where((F.col("label") == "ReplyOf") & (F.col("src") != F.col("dst")))
    answers = replies.groupBy(F.col("src").alias("node")).agg(
        F.max(F.struct("ts_ms", "record_id", "dst", "dst_label", "dst_id")).alias("a")).select(
        "node", F.col("a.dst").alias("up"), "a.ts_ms", "a.dst_label", "a.dst_id").checkpoint()
    posts = roots(answers.select("node", "up")).checkpoint()
    spans = posts.join(answers.select("node", "ts_ms"), "node").groupBy("root").agg(
        F.count(F.lit(1)).alias("posts"), F.max("depth").alias("depth"), F.min("ts_ms").alias("first_ms"), F.max("ts_ms").alias("last_ms"))
    names = answers.groupBy(F.col("up").alias("root")).agg(  # a root is the target of some answer
        F.first("dst_label").alias("root_label"), F.first("dst_id").alias("root_id"))
    members = posts.select(F.col("node").alias("dst"), "root").unionByName(spans.select(F.col("root").alias("dst"), "root"))
    written = edges.where("label = 'Author'").select("dst", "src").distinct()
    authors = look_up(written, members, ["dst"], F.col("src"), "thread").where("thread is not null").select(
        "thread.root", "src").distinct().groupBy("root").agg(F.count(F.lit(1)).alias("authors"))
    return spans.join(names, "root").join(authors, "root", "left").select(
        "root_label", "root_id", "posts", "depth", F.coalesce("authors", F.lit(0)).alias("authors"), "first_ms", "last_ms")


def user_interactions(spark, base_dir) -> DataFrame:
    """Who replies to whom or mentions whom: contacts between posts, counted between their authors.

    A post's author is the source of the latest Author edge that targets it.
    """
    edges = _first_copies(spark, base_dir)
    authors = edges.where("label = 'Author'").groupBy("dst").agg(F.max_by("src_id", F.struct("ts_ms", "record_id")).alias("author"))
    contacts = edges.where(F.col("label").isin("ReplyOf", "Mentioned", "At")).select("record_id", "label", "src", "dst", "dst_id", "ts_ms")
    found = look_up(contacts, authors.withColumnRenamed("dst", "src"), ["src"], F.col("record_id"), "sender")
    found = look_up(found, authors, ["dst"], F.col("record_id"), "receiver")
    to = F.when(F.col("label") == "At", F.col("dst_id")).otherwise(F.col("receiver.author"))
    pairs = found.select(F.col("sender.author").alias("from_user_id"), to.alias("to_user_id"), "label", "ts_ms").where("from_user_id != to_user_id")

    def number(label):
        return F.count(F.when(F.col("label") == label, 1))
    return pairs.groupBy("from_user_id", "to_user_id").agg(
        number("ReplyOf").alias("replies"), number("Mentioned").alias("post_mentions"), number("At").alias("user_mentions"),
        F.min("ts_ms").alias("first_ms"), F.max("ts_ms").alias("last_ms"))


def _fan_links(spark, base_dir) -> DataFrame:
    """Distinct links ``src, dst`` between different users."""
    fans = graph.load_edges(spark, base_dir).where("label = 'Fans' and src_label = 'User' and dst_label = 'User' and src_id != dst_id")
    return fans.select(F.col("src_id").alias("src"), F.col("dst_id").alias("dst")).distinct()


def user_influence(spark, base_dir, error: float = 1e-3) -> DataFrame:
    """Influence of every user over the graph of Fans edges, each value within ``error`` of the exact one."""
    return influence.influence(_fan_links(spark, base_dir), error=error).select(F.col("node").alias("user_id"), "influence", "links_in", "links_out")


def user_communities(spark, base_dir) -> DataFrame:
    """The community of every user: users that Fans edges link closely, whichever way they point."""
    pairs = _fan_links(spark, base_dir).select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()
    return communities.communities(pairs).withColumnsRenamed({"node": "user_id", "community": "community_id"})


def vertex_history(spark, base_dir) -> DataFrame:
    """Every vertex's properties over time, one row for each period in which they stayed the same.

    Periods are found from short digests of the properties, which join the periods once, at the end.
    """
    shared_dir(spark)
    edges = social.load_edges(spark, base_dir)
    first = snapshots.first_copies(edges.select("edge_id", "record_id"), "edge_id", "record_id", ["record_id"])
    kept = edges.join(first.select("record_id"), "record_id")

    def shown(side, role):
        return F.struct(*[F.col(f"{side}_{c}").alias(c) for c in ("label", "id", "props")], F.lit(role).alias("role"))
    showings = kept.select("ts_ms", "record_id", F.inline(F.array(shown("src", 0), shown("dst", 1))))
    latest = showings.groupBy("label", "id", "ts_ms").agg(F.max_by("props", F.struct("record_id", "role")).alias("props"))
    content = F.to_json(F.array_sort(F.map_entries("props")))  # equal for equal properties in any order
    latest = latest.select("*", vertex_key(F.col("label"), F.col("id")).alias("vertex"), F.unhex(F.sha2(content, 256)).alias("digest")).checkpoint()
    steps = with_previous(latest.select("vertex", "ts_ms", "digest"), ["vertex"], ["ts_ms"], ["digest"])
    begins = steps.where(F.col("previous").isNull() | ~F.col("digest").eqNullSafe(F.col("previous.digest")))
    later = with_previous(begins.select("vertex", "ts_ms", (-F.col("ts_ms")).alias("back")), ["vertex"], ["back"], ["ts_ms"], "next")
    return later.join(latest.drop("digest"), ["vertex", "ts_ms"]).select(
        "label", "id", F.col("ts_ms").alias("valid_from_ms"), F.col("next.ts_ms").alias("valid_to_ms"), "props")
