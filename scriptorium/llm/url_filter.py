"""URL filter: explicit rules first, then a ratio of two character language models.

One variable-order Markov model is estimated on accepted addresses and one on
rejected ones. Each order is smoothed by the next shorter one, weighted by how
many different characters have followed the context (Witten-Bell). An address
is judged by the difference of its log-likelihoods per character, against a
threshold calibrated on labelled addresses that the models have not seen.

The models are one table with a row for every context seen and for every
character seen after it, so they grow with the addresses they are counted
from. Characters are those of the address in lower case, of any script.
Addresses are scored by joining their characters and contexts to the table.

Rules: an address that is NULL or has no ``://`` has an empty host and path;
it fits no rule and is scored as it is. The models reject nothing where they
could not tell labelled addresses apart that they had not seen.

Where the labels come from rules, score :func:`beyond_rules` and hold out whole
hosts. The models would otherwise only repeat the rules.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scriptorium.llm.runtime import join_groups, prepare, saved

# Most characters before the one predicted.
ORDER = 6

# Stands before and after an address.
EDGE = "\0"

# Characters there can be; each is as likely before anything is seen.
CHARACTERS = 0x110000

# Rows in a batch that a Python worker returns.
BATCH_ROWS = 65_536

# One labelled address in this many is kept for calibration.
HELD_OUT = 5

# Bins between the lowest and highest score for calibration.
BINS = 1600
SCORE_RANGE = 16.0

# How likely models that know nothing may seem to tell labelled addresses apart.
CHANCE = 0.001


@dataclass(frozen=True)
class Rule:
    """``allow`` or ``block`` for a host with its subdomains, and paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def host_and_path(url: str) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address, both empty without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(F.col(url), F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.regexp_extract(text, parts, 1), upper, upper.lower()), F.regexp_extract(text, parts, 2)


def apply_rules(pages: DataFrame, rules: list[Rule], url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``rule_verdict``, the last two NULL where no rule fits.

    The longest rule that fits wins.
    """
    host, path = host_and_path(url)
    located = pages.withColumns({"host": host, "path": path})
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = F.concat(F.lit("."), "host").endswith(f".{r.host}") & F.col("path").startswith(r.path)
        rule, verdict = F.when(fits, r.host + r.path).otherwise(rule), F.when(fits, r.verdict).otherwise(verdict)
    return located.withColumns({"rule": rule, "rule_verdict": verdict})


def beyond_rules(url: str, rules: list[Rule]) -> Column:
    """What ``rules`` can't look at in an address: the front of its host and its deeper folders.

    Left out are as many labels at the end of the host, and as many folders
    at the start of the path, as the longest of the rules has.
    """
    labels = max((r.host.count(".") + 1 for r in rules), default=0)
    folders = max((r.path.rstrip("/").count("/") for r in rules), default=0)
    host, path = host_and_path(url)
    names = F.split(host, r"\.")
    front = F.array_join(F.slice(names, F.lit(1), F.greatest(F.size(names) - labels, F.lit(0))), ".")
    deeper = F.concat(front, F.regexp_replace(path, f"^(/[^/]*){{0,{folders}}}", ""))
    return F.when(F.contains(F.col(url), F.lit("://")), deeper).otherwise(F.col(url))


def _address(url: str) -> Column:
    return F.lower(F.coalesce(F.col(url), F.lit("")))


def windows(addresses: DataFrame) -> DataFrame:
    """From a key and an address, the key and ``window`` for every character, the end included: it and ``ORDER`` before it."""
    prepare(addresses.sparkSession)
    key = addresses.schema[0]

    def slide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
            padded = ((k, EDGE * ORDER + address + EDGE) for k, address in rows)
            for part in batched(((k, text[i:i + ORDER + 1]) for k, text in padded for i in range(len(text) - ORDER)), BATCH_ROWS):
                keys, texts = zip(*part)
                yield pa.RecordBatch.from_arrays([pa.array(keys, batch.schema.field(0).type), pa.array(texts, pa.string())],
                                                 names=[key.name, "window"])

    return addresses.mapInArrow(slide, f"`{key.name}` {key.dataType.simpleString()}, window string")


def count_contexts(labelled: DataFrame) -> DataFrame:
    """The models of all addresses ``url`` with their label ``accepted``.

    Row ``2 * n`` in ``step`` has a context ``text`` of n characters and the
    share of its probability that each model leaves to the shorter context;
    row ``2 * n + 1`` has a context with the character after it, and what the
    context itself adds to that character's probability.
    """
    seen = windows(labelled.select("accepted", _address("url"))).groupBy("window").agg(
        F.count_if("accepted").alias("accepted"), F.count_if(~F.col("accepted")).alias("rejected"))
    labels = ("accepted", "rejected")
    lengths = F.explode(F.sequence(F.lit(1), F.lit(ORDER + 1)))
    counted = seen.withColumn("length", lengths).groupBy(
        F.expr(f"substring(window, {ORDER + 2} - length, length)").alias("text")).agg(*(F.sum(x).alias(x) for x in labels))
    # A context has at most as many rows as there are characters.
    contexts = counted.groupBy(F.expr("left(text, length(text) - 1)").alias("context")).agg(
        F.collect_list(F.struct("text", *labels)).alias("followers"), *(F.sum(x).alias(x) for x in labels),
        *(F.greatest(F.count_if(F.col(x) > 0), F.lit(1)).alias(f"{x}_kinds") for x in labels))
    total = {x: F.col(x) + F.col(f"{x}_kinds") for x in labels}
    step = (2 * F.length("context")).cast("int")
    whole = F.struct(F.col("context").alias("text"), step.alias("step"), *((F.col(f"{x}_kinds") / total[x]).alias(x) for x in labels))
    each = F.transform("followers", lambda f: F.struct(
        f["text"].alias("text"), (step + 1).alias("step"), *((f[x] / total[x]).alias(x) for x in labels)))
    return contexts.select(F.inline(F.concat(F.array(whole), each)))


def probabilities(table: DataFrame, seen: DataFrame) -> DataFrame:
    """The probability of the last character of each ``window`` in both models, ``accepted`` and ``rejected``.

    There is one row per distinct window, with the number ``n`` of its rows in ``seen``.
    """
    # Short rows, as there are many: a context is the end of the window without its last character.
    wanted = seen.groupBy("window").agg(F.count("*").alias("n")).select(
        "window", "n", F.explode(F.sequence(F.lit(0), F.lit(2 * ORDER + 1))).alias("step")).select(
        "window", "n", "step", F.expr(f"substring(window, {ORDER + 1} - step div 2, step div 2 + step % 2)").alias("text"))
    # From the shortest context to the longest, its own row before the character's.
    steps = wanted.join(table, ["text", "step"]).groupBy("window", "n").agg(
        F.sort_array(F.collect_list(F.struct("step", "accepted", "rejected"))).alias("steps"))
    start = F.lit(1 / CHARACTERS)
    both = F.aggregate("steps", F.struct(start.alias("accepted"), start.alias("rejected")), lambda p, step: F.struct(*(
        F.when(step["step"] % 2 == 0, p[x] * step[x]).otherwise(p[x] + step[x]).alias(x) for x in ("accepted", "rejected"))))
    return steps.select("window", "n", both.alias("both")).select("window", "n", "both.*")


@dataclass(frozen=True)
class UrlModel:
    """The table of both models, and the least score that is accepted."""

    table: DataFrame
    threshold: float

    def score(self, pages: DataFrame, url: str = "url") -> DataFrame:
        """``pages`` with ``score``, the mean log-likelihood ratio of the characters of each address."""
        address = _address(url)
        # Addresses can be long and have a row for each character, so a digest stands for them.
        key = F.unhex(F.md5(address))
        seen = windows(pages.select(key.alias("_address"), address).distinct())
        ratios = probabilities(self.table, seen).select("window", "n", (F.ln("accepted") - F.ln("rejected")).alias("ratio"))
        rated = join_groups(seen, saved(ratios, "url-windows"), ["window"], "n", "_address")
        scores = rated.groupBy("_address").agg(F.avg("ratio").alias("_score"))
        scored = pages.withColumn("_address", key).join(scores, "_address", "left")
        return scored.withColumn("score", F.coalesce("_score", F.lit(0.0))).drop("_address", "_score")


def _threshold(scores: DataFrame) -> float:
    """The score with the smallest sum of both error rates, from one histogram per label.

    Addresses of one ``together`` count as one, by their mean. If the labels
    are told apart no better than chance may do (one-sided
    Kolmogorov-Smirnov test), the result is minus infinity.
    """
    scores = scores.groupBy("accepted", "together").agg(F.avg("score").alias("score"))
    position = (F.col("score") + SCORE_RANGE) / (2 * SCORE_RANGE) * BINS
    binned = scores.groupBy("accepted", F.greatest(F.lit(0), F.least(F.lit(BINS - 1), F.floor(position))).alias("bin"))
    histogram = np.zeros((2, BINS))
    for row in binned.count().collect():
        histogram[int(row["accepted"]), row["bin"]] = row["count"]
    sizes = histogram.sum(axis=1)
    if not sizes.all():
        return -np.inf
    below = np.cumsum(histogram / histogram.sum(axis=1, keepdims=True), axis=1)
    errors = np.concatenate([[1.0], below[1] + 1 - below[0]])
    if 1 - errors.min() <= np.sqrt(-np.log(CHANCE) / 2 * sizes.sum() / sizes.prod()):
        return -np.inf
    best = np.flatnonzero(np.isclose(errors, errors.min()))
    # In the middle of the bounds that do equally well.
    return (best[0] + best[-1]) / 2 / BINS * 2 * SCORE_RANGE - SCORE_RANGE


def fit(labelled: DataFrame, url: str = "url", accepted: str = "accepted", together: str | None = None) -> UrlModel:
    """Estimate both models on all ``labelled`` addresses but those held out for the threshold.

    Addresses with the same value in the column ``together``, such as their
    host, are held out or learned as a whole; by default, equal addresses.
    """
    rows = labelled.select(
        F.col(url).alias("url"), F.col(accepted).cast("boolean").alias("accepted"), F.col(together or url).alias("together"),
    ).where("accepted IS NOT NULL").withColumn("held_out", F.pmod(F.xxhash64("together"), F.lit(HELD_OUT)) == 0)
    learned = rows.where("NOT held_out")
    if learned.select("accepted").distinct().count() < 2:
        return UrlModel(count_contexts(learned.limit(0)), -np.inf)
    table = saved(count_contexts(learned), "url-model")
    return UrlModel(table, _threshold(UrlModel(table, 0.0).score(rows.where("held_out"))))


def judge_urls(pages: DataFrame, rules: list[Rule], model: UrlModel, url: str = "url", scored: str | None = None) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``score`` and ``verdict`` (``allow`` or ``block``).

    The verdict is the rule's where one fits, otherwise the models'. They
    score the column ``scored``, by default the whole address.
    """
    judged = model.score(apply_rules(pages, rules, url), scored or url)
    by_model = F.when(F.col("score") >= model.threshold, "allow").otherwise("block")
    return judged.withColumn("verdict", F.coalesce("rule_verdict", by_model)).drop("rule_verdict")
