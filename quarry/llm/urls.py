"""Judge URLs by rules and, where no rule fits, by a character language-model ratio.

The URLs that rules accept and reject train two variable-order Markov models over a small alphabet.
A URL without a rule is judged by the difference of its log-likelihoods under the two, divided by its
length and compared with a threshold.  Every fifth labelled URL is held out of the models to calibrate it.
The models' contexts grow by a character whenever the labelled text grows tenfold.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.scratch import stored

#: The models' alphabet: other characters count as "*", all digits as "0", and "^" starts a URL.
ALPHABET = "abcdefghijklmnopqrstuvwxyz0:/.?#=&%-_~+*^"
HELD_OUT = 5  # one labelled URL in so many calibrates the threshold
ALLOW, BLOCK = "allow", "block"


def host_of(url: Column | str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column | str) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest of (verdict, host + path) that fits the columns host and path, and its verdict; null if none fits.

    A rule fits its host and all subdomains if the path starts with the rule's.
    """
    rule = verdict = F.lit(None).cast("string")
    for decision, pattern in sorted(rules, key=lambda r: len(r[1])):
        host, slash, path = pattern.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(slash + path)
        rule, verdict = F.when(fits, F.lit(pattern)).otherwise(rule), F.when(fits, F.lit(decision)).otherwise(verdict)
    return rule, verdict


def _letters(url: str) -> Column:
    lower = F.lower(F.coalesce(url, F.lit("")))
    return F.regexp_replace(F.regexp_replace(lower, r"\d", "0"), r"[^a-z0:/.?#=&%\-_~+]", "*")


def longest_ngram(characters: int) -> int:
    """How many characters the longest n-grams have in models of a text of so many characters."""
    return max(3, int(math.log10(max(1, characters))))


def _ngrams(urls: DataFrame, longest: int, *keep: str) -> DataFrame:
    """A row per character of each URL: the ``longest`` characters that end there."""
    letters = urls.select(*keep, F.split(F.concat(F.lit("^" * (longest - 1)), _letters("url")), "").alias("letters"))
    shifted = [F.slice("letters", k + 1, F.size("letters") - k) for k in range(1, longest)]
    ngrams = reduce(lambda found, following: F.zip_with(found, following, lambda a, b: F.concat(a, b)), shifted, F.col("letters"))
    return letters.select(*keep, F.explode(ngrams).alias("ngram")).where("ngram is not null")


def fit_ratio(labelled: DataFrame, longest: int) -> DataFrame:
    """Log-likelihood ratios (allow over block) of every n-gram seen of up to ``longest`` characters: ngram, order and ratio.

    ``labelled`` has url and verdict.  Each order's probabilities are smoothed with the next lower
    order's (Witten-Bell), down to a uniform one, and an unseen n-gram takes its longest seen ending.
    """
    counts = stored(_ngrams(labelled, longest, "verdict").groupBy("ngram")
                    .agg(*[F.count_if(F.col("verdict") == v).alias(v) for v in (ALLOW, BLOCK)]), "url-ngrams")
    model, lower = None, None
    for order in range(1, longest + 1):
        own = counts.groupBy(F.substring("ngram", longest - order + 1, order).alias("ngram")).agg(*[F.sum(v).alias(v) for v in (ALLOW, BLOCK)])
        context = Window.partitionBy(F.substring("ngram", 1, order - 1))
        own = own.select("ngram", *[c for v in (ALLOW, BLOCK) for c in (F.col(v), F.sum(v).over(context).alias(f"all_{v}"),
                                                                     F.greatest(F.count_if(F.col(v) > 0).over(context), F.lit(1)).alias(f"kinds_{v}"))])
        if lower is None:
            own = own.withColumns({f"low_{v}": F.lit(1 / len(ALPHABET)) for v in (ALLOW, BLOCK)})
        else:
            own = own.join(lower.select(F.col("ngram").alias("ending"), *[F.col(f"p_{v}").alias(f"low_{v}") for v in (ALLOW, BLOCK)]),
                           F.substring("ngram", 2, order) == F.col("ending"))
        smoothed = {f"p_{v}": (F.col(v) + F.col(f"kinds_{v}") * F.col(f"low_{v}")) / (F.col(f"all_{v}") + F.col(f"kinds_{v}")) for v in (ALLOW, BLOCK)}
        lower = stored(own.withColumns(smoothed).select("ngram", *smoothed), f"url-model-{order}")
        level = lower.select("ngram", F.lit(order).alias("order"), F.log(F.col(f"p_{ALLOW}") / F.col(f"p_{BLOCK}")).alias("ratio"))
        model = level if model is None else model.union(level)
    return stored(model, "url-model")


def ratios(urls: DataFrame, model: DataFrame, longest: int, key: str) -> DataFrame:
    """Mean log ratio per character for each value of ``key``; URLs without characters are left out.

    The model is looked up once for each distinct n-gram of the URLs.
    """
    ngrams = _ngrams(urls, longest, key)
    found = ngrams.select("ngram").distinct()
    for order in range(1, longest + 1):
        level = model.where(F.col("order") == order).select(F.col("ngram").alias(f"ngram{order}"), F.col("ratio").alias(f"ratio{order}"))
        found = found.join(level, F.substring("ngram", longest - order + 1, order) == F.col(f"ngram{order}"), "left")
    best = F.coalesce(*[F.col(f"ratio{order}") for order in range(longest, 0, -1)], F.lit(0.0))
    return ngrams.join(stored(found.select("ngram", best.alias("ratio")), "url-lookups"), "ngram").groupBy(key).agg(F.avg("ratio").alias("ratio"))


def calibrated(scored: DataFrame, bins: int = 1000) -> float:
    """The threshold on ``ratio`` with the best balanced accuracy for ``verdict``; 0 if a verdict is missing."""
    binned = scored.groupBy(F.width_bucket("ratio", F.lit(-5.0), F.lit(5.0), F.lit(bins)).alias("bin")).agg(
        *[F.count_if(F.col("verdict") == v).alias(v) for v in (ALLOW, BLOCK)])
    upto, every = Window.orderBy("bin"), Window.partitionBy()
    share = lambda verdict: F.try_divide(F.sum(verdict).over(upto), F.sum(verdict).over(every))
    right = share(BLOCK) + 1 - share(ALLOW)
    edges = binned.select("bin", right.alias("right"), F.lead("bin").over(upto).alias("next")).where("right is not null")
    best = edges.orderBy(F.desc("right"), "bin").first()
    if best is None:
        return 0.0
    return -5 + 10 / bins * (best["bin"] + (best["next"] or best["bin"] + 1) - 1) / 2


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Add host, path, rule, ratio and verdict to every row of ``pages``, from its ``url``.

    ``rules`` are (allow or block, host + path), such as ("block", "example.com/ads/").  The verdict is
    the fitting rule's; without one, allow if the URL's ratio reaches the calibrated threshold.  Null and
    empty URLs, and all URLs if the rules accept or reject none, have ratio 0 and are allowed.  Columns of
    ``pages`` named as the new ones are replaced.  Equal URLs are judged once, very long ones whole.
    """
    pages = pages.drop("host", "path", "rule", "ratio", "verdict")
    rule, verdict = fitting_rule(rules)
    ruled = pages.withColumn("host", host_of("url")).withColumn("path", path_of("url")).withColumns({"rule": rule, "verdict": verdict})
    urls = stored(ruled.where("url is not null").select("url", "verdict").distinct().withColumn("id", F.monotonically_increasing_id()), "urls")
    held_out = F.pmod(F.xxhash64("url"), F.lit(HELD_OUT)) == 0
    labelled = urls.where(F.col("verdict").isNotNull() & ~held_out)
    verdicts, characters = labelled.agg(F.count_distinct("verdict"), F.sum(F.length("url"))).first()
    if verdicts < 2:
        return ruled.withColumn("ratio", F.lit(0.0)).withColumn("verdict", F.coalesce("verdict", F.lit(ALLOW)))
    longest = longest_ngram(characters)
    scored = stored(urls.join(ratios(urls, fit_ratio(labelled, longest), longest, "id"), "id"), "url-ratios")
    threshold = calibrated(scored.where(F.col("verdict").isNotNull() & held_out))
    judged = ruled.join(scored.select(F.col("url").alias("scored_url"), "ratio"), F.col("url") == F.col("scored_url"), "left").drop("scored_url")
    method = F.when(F.coalesce("ratio", F.lit(threshold)) >= threshold, ALLOW).otherwise(BLOCK)
    return judged.withColumns({"ratio": F.coalesce("ratio", F.lit(0.0)), "verdict": F.coalesce("verdict", method)})
