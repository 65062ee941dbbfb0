"""Accept or block URLs by host rules and, elsewhere, by how they are written.

URLs that a rule decides are the examples: two character models, one of
accepted and one of blocked URLs, count every character after its preceding
ones, up to ``ORDER - 1`` of them. Longer contexts are smoothed with shorter
ones, so a model uses as much context as it has seen. A URL without a rule is
judged by the difference of the two log-likelihoods per character, against
the threshold that best separates the examples. All of it is DataFrame
expressions; models are joined to the distinct character sequences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from sensorframe.llm.tables import read, written

# (host suffix, start of the path, verdict)
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
ORDER = 5
ALPHABET = 96
STEPS = 200


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring_index(F.substring(url, F.instr(url, "://") + F.lit(3), F.length(url)), "#", 1))
    rest = F.substring_index(F.coalesce(rest, F.lit("")), "?", 1)
    slash = F.instr(rest, "/")
    host = F.when(slash > 0, F.substring(rest, F.lit(1), slash - 1)).otherwise(rest)
    path = F.when(slash > 0, F.substring(rest, slash, F.length(rest))).otherwise(F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, upper, upper.lower()), path


def matching_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule that covers a host, its subdomains and a path's start."""
    chosen = F.lit(None).cast("struct<rule:string,verdict:string>")
    for suffix, start, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        covers = ((host == suffix) | host.endswith("." + suffix)) & path.startswith(start)
        rule = F.struct(F.lit(suffix + start).alias("rule"), F.lit(verdict).alias("verdict"))
        chosen = F.when(covers, rule).otherwise(chosen)
    return chosen


def character_sequences(urls: DataFrame, order: int = ORDER) -> DataFrame:
    """Every ``order`` characters of ``host`` and ``path``, as ``gram``, one row each."""
    text = F.concat(F.lit(" " * (order - 1)), F.lower(F.concat("host", "path")))
    starts = F.sequence(F.lit(1), F.length(text) - order + 1)
    grams = F.when(
        F.length(text) >= order, F.transform(starts, lambda i: F.substring(text, i, F.lit(order)))
    )
    return urls.withColumn("gram", F.explode(grams))


def log_ratios(counts: DataFrame, order: int = ORDER) -> DataFrame:
    """``gram, ratio``: log of a character's probability after its context among
    accepted URLs over that among blocked ones.

    ``counts`` has every ``gram`` of the corpus with ``good`` and ``bad``
    counts (0 where only undecided URLs have it). Each order's estimate is
    drawn towards the shorter context's by Witten-Bell weights.
    """
    names = ("good", "bad")
    level = counts.withColumns({f"p_{n}": F.lit(1.0 / ALPHABET) for n in names})
    for k in range(1, order + 1):
        # Counts of the last k characters, and of the k - 1 before the last.
        tail = F.substring("gram", order - k + 1, k)
        context = F.substring("gram", order - k + 1, k - 1)
        of_tail = counts.groupBy(tail.alias("tail")).agg(*[F.sum(n).alias(f"n_{n}") for n in names])
        of_context = of_tail.groupBy(F.substring("tail", 1, k - 1).alias("context")).agg(
            *[F.sum(f"n_{n}").alias(f"all_{n}") for n in names],
            *[F.sum((F.col(f"n_{n}") > 0).cast("long")).alias(f"kinds_{n}") for n in names],
        )
        level = (
            level.withColumns({"tail": tail, "context": context})
            .join(of_tail, "tail")
            .join(of_context, "context")
        )
        smoothed = {
            f"p_{n}": F.when(
                F.col(f"all_{n}") > 0,
                (F.col(f"n_{n}") + F.col(f"kinds_{n}") * F.col(f"p_{n}"))
                / (F.col(f"all_{n}") + F.col(f"kinds_{n}")),
            ).otherwise(F.col(f"p_{n}"))
            for n in names
        }
        level = level.withColumns(smoothed).select("gram", *names, "p_good", "p_bad")
    return level.select("gram", F.log(F.col("p_good") / F.col("p_bad")).alias("ratio"))


def judge_urls(pages: DataFrame, page_id: str = "page_id", url: str = "url", rules=RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict, score`` for every row of ``pages``.

    ``score`` is the mean log ratio per character (0 without characters). A
    null URL has an empty host and path. Repeated URLs are scored once. If
    the rules decide no URL, or all one way, undecided ones are allowed.
    """
    host, path = url_parts(F.col(url))
    parts = pages.select(F.col(page_id).alias("page_id"), host.alias("host"), path.alias("path"))
    ruled = matching_rule(F.col("host"), F.col("path"), rules)
    # How often a host and path occurs doesn't matter: each is one example.
    urls = written(
        parts.groupBy("host", "path").agg(F.count("*").alias("pages")).withColumn("by", ruled), "urls"
    )
    grams = character_sequences(urls.select("host", "path", "by.verdict"))
    counts = written(
        grams.groupBy("gram").agg(
            F.count_if(F.col("verdict") == "allow").alias("good"),
            F.count_if(F.col("verdict") == "block").alias("bad"),
        ),
        "grams",
    )
    ratios = written(log_ratios(counts), "ratios")
    scored = written(
        grams.join(ratios, "gram").groupBy("host", "path", "verdict").agg(F.avg("ratio").alias("score")),
        "scored",
    )
    # Threshold: the middle of the gap between scores that separates the examples best.
    step = 1.0 / STEPS
    bins = (
        scored.where("verdict is not null")
        .groupBy(F.floor(F.greatest(F.lit(-5.0), F.least(F.lit(5.0), "score")) / step).alias("bin"))
        .agg(
            F.count_if(F.col("verdict") == "allow").alias("good"),
            F.count_if(F.col("verdict") == "block").alias("bad"),
        )
    )  # at most 10 * STEPS + 1 rows
    all_bins, below = W.partitionBy(F.lit(1)), W.partitionBy(F.lit(1)).orderBy("bin")
    best = (
        bins.withColumns(
            {
                "kept": 1 - (F.sum("good").over(below) - F.col("good")) / F.sum("good").over(all_bins),
                "stopped": (F.sum("bad").over(below) - F.col("bad")) / F.sum("bad").over(all_bins),
                "last": F.coalesce(F.lag("bin").over(below), F.col("bin") - 1),
            }
        )
        .orderBy(F.desc(F.col("kept") + F.col("stopped")), "bin")
        .first()
    )
    decided = best is not None and best["kept"] is not None and best["stopped"] is not None
    threshold = (best["last"] + 1 + best["bin"]) / 2 * step if decided else float("-inf")
    known = scored.select("host", "path", "score")
    return (
        parts.join(known, ["host", "path"], "left")
        .withColumns({"by": ruled, "score": F.coalesce("score", F.lit(0.0))})
        .select(
            "page_id",
            "host",
            "path",
            F.col("by.rule").alias("rule"),
            F.coalesce(
                "by.verdict", F.when(F.col("score") >= threshold, "allow").otherwise("block")
            ).alias("verdict"),
            "score",
        )
    )


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked."""
    return judge_urls(read(spark, base_dir, "pages"))
