"""Page navigation reports: landing and exit pages, page-to-page transitions and PageRank.

Landing pages, exit pages and transitions are read from each session's own
hits array with higher-order functions, before final versions are chosen, so
no shuffle is needed to order a session's hits and the version shuffle
carries only the (hit number, path) pairs of page hits. PageRank iterates joins over the transition graph, which has
one row per (page, next page) pair, and checkpoints to cut the lineage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions import rounded_percent
from shoplens.operators.summaries import final_summaries

PAGE_FIELDS = ("hits.hitNumber", "hits.type", "hits.page.pagePath")


def _page_hits() -> Column:
    """The session's PAGE hits with a hit number, as (hitNumber, path) structs in hit order."""
    pages = F.filter("hits", lambda h: (h["type"] == "PAGE") & h["hitNumber"].isNotNull())
    return F.array_sort(
        F.transform(pages, lambda h: F.struct(h["hitNumber"].alias("n"), h["page"]["pagePath"].alias("path")))
    )


def landing_page_bounce_rate(sessions: DataFrame) -> DataFrame:
    """Sessions, bounces and bounce rate per landing page (path of the first PAGE hit)."""
    s = final_summaries(sessions, None, None, _page_hits().alias("p"), F.col("totals.bounces").alias("bounces")).select(
        F.element_at("p", 1)["path"].alias("landing_page"), F.size("p").alias("pages"), "bounces"
    ).where(F.col("pages") > 0)
    return (
        s.groupBy("landing_page")
        .agg(F.count(F.lit(1)).alias("sessions"), F.count("bounces").alias("bounces"))
        .withColumn("bounce_rate", rounded_percent("bounces", "sessions"))
    )


def exit_pages(sessions: DataFrame) -> DataFrame:
    """Sessions ending on each page path, its page views over all sessions, and the exit rate."""
    all_pages = F.transform(F.filter("hits", lambda h: h["type"] == "PAGE"), lambda h: h["page"]["pagePath"])
    final = final_summaries(sessions, None, None, _page_hits().alias("p"), all_pages.alias("all_pages"))
    exits = (
        final.select(F.element_at("p", -1)["path"].alias("page_path"), F.size("p").alias("pages"))
        .where(F.col("pages") > 0)
        .groupBy("page_path")
        .agg(F.count(F.lit(1)).alias("exits"))
    )
    views = (
        final.select(F.explode("all_pages").alias("page_path"))
        .groupBy("page_path")
        .agg(F.count(F.lit(1)).alias("pageviews"))
    )
    return exits.join(views, exits["page_path"].eqNullSafe(views["page_path"]), "left").select(
        exits["page_path"], "exits", "pageviews", rounded_percent("exits", "pageviews").alias("exit_rate")
    )


def transition_rows(sessions: DataFrame) -> DataFrame:
    """One row per consecutive pair of PAGE hits in each final session: ``fullVisitorId, visitId, from_page, to_page``."""
    s = final_summaries(sessions, None, None, _page_hits().alias("pages"))
    pairs = F.transform(
        F.sequence(F.lit(1), F.size("pages") - 1),
        lambda i: F.struct(
            F.element_at("pages", i)["path"].alias("from_page"), F.element_at("pages", i + 1)["path"].alias("to_page")
        ),
    )
    return s.where(F.size("pages") > 1).select("fullVisitorId", "visitId", F.inline(pairs))


def page_transitions(sessions: DataFrame) -> DataFrame:
    """How often visitors move from one page path to the next within a session, and in how many sessions."""
    per_session = transition_rows(sessions).groupBy("from_page", "to_page", "fullVisitorId", "visitId").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_session.groupBy("from_page", "to_page").agg(
        F.sum("n").alias("transitions"), F.count(F.lit(1)).alias("sessions")
    )


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-11,
    max_iterations: int = 200,
    checkpoint_every: int = 5,
) -> DataFrame:
    """PageRank over ``nodes(page)`` and weighted directed ``edges(src, dst, weight)``.

    Solves ``rank(p) = (1 - d) / N + d * (sum_a rank(a) w(a, p) / out(a) + sum_dangling rank / N)``
    by power iteration until the L1 change is below ``tolerance``; pages without
    outgoing weight are dangling and spread their rank evenly. Each step is a
    join of the edge list with the current ranks and a sum per target page; the
    driver only reads two numbers per step. The rank table is checkpointed
    (to the session's checkpoint folder) every few steps to cut the lineage.
    """
    nodes = nodes.select("page").distinct().checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("page").alias("page_path"), F.lit(None).cast("double").alias("rank"))
    out = edges.groupBy("src").agg(F.sum("weight").alias("out")).where(F.col("out") > 0)
    links = (
        edges.join(out, "src")
        .select("src", "dst", (F.col("weight") / F.col("out")).alias("share"))
        .checkpoint()
    )
    flagged = nodes.join(out.select(F.col("src").alias("page"), F.lit(False).alias("has_out")), "page", "left").select(
        "page", F.col("has_out").isNull().alias("dangling")
    )
    ranks, held = flagged.withColumn("rank", F.lit(1.0 / n)).checkpoint(), None
    dangling = ranks.agg(F.sum(F.when(F.col("dangling"), F.col("rank")))).first()[0] or 0.0
    for step in range(1, max_iterations + 1):
        base = (1.0 - damping) / n + damping * dangling / n
        contributions = (
            links.join(ranks.select(F.col("page").alias("src"), "rank"), "src")
            .groupBy(F.col("dst").alias("page"))
            .agg(F.sum(F.col("rank") * F.col("share")).alias("c"))
        )
        new = ranks.select("page", "dangling", F.col("rank").alias("old")).join(contributions, "page", "left").select(
            "page", "dangling", "old", (F.lit(base) + F.lit(damping) * F.coalesce("c", F.lit(0.0))).alias("rank")
        )
        new = new.checkpoint() if step % checkpoint_every == 0 else new.persist()
        # One small job per step: the L1 change and the dangling mass for the next step.
        change, dangling = new.agg(
            F.sum(F.abs(F.col("rank") - F.col("old"))), F.sum(F.when(F.col("dangling"), F.col("rank")))
        ).first()
        dangling = dangling or 0.0
        if held is not None:
            held.unpersist()
        ranks, held = new.drop("old"), new
        if change is not None and change < tolerance:
            break
    else:
        raise RuntimeError(f"ranks still changed by {change} after {max_iterations} iterations")
    ranks = ranks.checkpoint()  # the result must not depend on the cache
    held.unpersist()
    return ranks.select(F.col("page").alias("page_path"), "rank")


def page_rank_of_pages(sessions: DataFrame) -> DataFrame:
    """PageRank of page paths over the page-transition graph of final sessions (NULL paths left out)."""
    edges = (
        page_transitions(sessions)
        .where(F.col("from_page").isNotNull() & F.col("to_page").isNotNull())
        .select(F.col("from_page").alias("src"), F.col("to_page").alias("dst"), F.col("transitions").alias("weight"))
    )
    paths = F.filter(
        F.transform(F.filter("hits", lambda h: h["type"] == "PAGE"), lambda h: h["page"]["pagePath"]),
        lambda path: path.isNotNull(),
    )
    pages = final_summaries(sessions, None, None, paths.alias("paths")).select(F.explode("paths").alias("page"))
    return page_rank(pages, edges)
