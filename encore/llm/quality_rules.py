"""Quality rules for documents and for the hosts they come from.

Every document is measured by fixed rules. Failures are then counted per host,
and each host's failure rate is shrunk towards that of all hosts with a beta
prior whose strength is estimated from the hosts themselves, so a host with
few documents is not condemned by one bad page. Documents of a host whose
shrunk rate is too high go with their host.

Only DataFrame functions are used. Repeated word sequences are found inside
the row: window hashes are packed with their positions into sortable numbers,
so a text of n words costs a sort, not a comparison of all windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.scratch import materialise

WHITE_SPACE = r"[\x20\x09-\x0D]+"
MIN_WORDS = 50
# Shares of a text's words above which a rule fails.
MAX_REPEATED_PERCENT, MAX_SYMBOLS_PERCENT, MAX_DUPLICATE_LINES_PERCENT = 50, 25, 50
# A host with a larger shrunk share of failing documents is rejected.
MAX_HOST_FAILURES = 0.6
# Low bits of a packed number that hold a window's position.
_POSITION_BITS = 30


def _repeated_words(words: Column) -> Column:
    """Number of words in 3-word windows that the text has twice or more."""
    hashes = F.transform(F.sequence(F.lit(0), F.size(words) - 3),
                         lambda i: F.xxhash64(words[i], words[i + 1], words[i + 2]))

    def candidates(hashes: Column) -> Column:
        """Windows whose upper hash bits occur again, as (hash, position)."""
        packed = F.sort_array(F.transform(hashes, lambda h, i: F.shiftleft(F.shiftright(h, _POSITION_BITS), _POSITION_BITS)
                                          .bitwiseOR(i.cast("long"))))
        upper = lambda x: F.shiftright(x, _POSITION_BITS)
        pick = lambda sorted_: F.filter(sorted_, lambda x, i: (
            (i > 0) & (upper(x) == upper(F.get(sorted_, i - 1)))) | F.coalesce(upper(x) == upper(F.get(sorted_, i + 1)), F.lit(False)))
        return F.transform(_let(packed, pick), lambda x: x.bitwiseAND(F.lit(2**_POSITION_BITS - 1)).cast("int"))

    def repeated(hashes: Column) -> Column:
        """Sorted positions of windows whose whole hash occurs again."""
        found = F.sort_array(F.transform(candidates(hashes), lambda i: F.struct(hashes[i].alias("h"), i.alias("i"))))
        same = lambda rows: F.filter(rows, lambda x, k: (
            (k > 0) & (x["h"] == F.get(rows, k - 1)["h"])) | F.coalesce(x["h"] == F.get(rows, k + 1)["h"], F.lit(False)))
        return F.sort_array(F.transform(_let(found, same), lambda x: x["i"]))

    covered = lambda at: F.aggregate(
        at, F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
        lambda done, i: F.struct((done["n"] + F.least(F.lit(3), i - done["last"])).alias("n"), i.alias("last")))["n"]
    return F.when(F.size(words) < 3, 0).otherwise(_let(_let(hashes, repeated), covered))


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once per row."""
    return F.transform(F.array(value), use)[0]


def measure_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Append word, symbol, line and repetition counts of each text.

    NULL and empty texts count nothing. A line counts if it has a word. Existing
    columns of these names are replaced.
    """
    docs = docs.drop("n_words", "word_chars", "n_repeat_words", "n_lines", "n_dup_lines", "n_symbols", "_words", "_lines")
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = _let(F.array_remove(F.split(text, WHITE_SPACE), ""), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"), F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        _repeated_words(words).cast("long").alias("n_repeat_words")))
    counted_lines = _let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n_lines"), (
        F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    return (docs.withColumns({"_words": counted, "_lines": counted_lines,
                              "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long")})
            .select("*", "_words.*", "_lines.*").drop("_words", "_lines"))


def host_verdicts(measured: DataFrame, host_col: str, max_failures: float = MAX_HOST_FAILURES) -> DataFrame:
    """Per host: documents, failures, shrunk failure rate and whether it is kept.

    The beta prior has the mean of all documents; its strength follows from
    how far host rates spread beyond what chance explains (by moments). Only
    the sums over all hosts reach the driver for that.
    """
    hosts = measured.groupBy(host_col).agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("failed").cast("long")).alias("bad"))
    rate = F.col("bad") / F.col("n")
    total = hosts.agg(F.coalesce(F.sum("n"), F.lit(1)).alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"),
                      F.count(F.lit(1)).alias("hosts"), F.coalesce(F.sum(F.col("n") * rate * rate), F.lit(0.0)).alias("squares")).first()
    mean = total["bad"] / total["n"]
    # Between-host variance: the spread of host rates less the binomial part.
    chance = mean * (1 - mean)
    spread = max(total["squares"] / total["n"] - mean * mean - chance * total["hosts"] / total["n"], chance / 1000, 1e-9)
    strength = max(1.0, chance / spread - 1)
    shrunk = (F.col("bad") + mean * strength) / (F.col("n") + strength)
    return hosts.select(F.col(host_col).alias("_host"), F.col("n").alias("host_documents"),
                        shrunk.alias("host_failure_rate"), (shrunk <= max_failures).alias("host_kept"))


def apply_quality_rules(docs: DataFrame, text_col: str = "text", host_col: str = "source") -> DataFrame:
    """Measure documents, judge their hosts and decide which documents to keep.

    Appends the counts of :func:`measure_documents`, ``base_failed`` (fewer
    than 50 words, or more than half of them in repeated sequences), ``failed``
    (that, or too many symbols or repeated lines), the host's shrunk failure
    rate and ``kept``: neither the document nor its host failed. Documents
    without a host are one host. All other columns but the text pass through, and
    existing columns with a result's name are replaced.
    """
    docs = docs.drop("base_failed", "failed", "kept", "_host", "host_documents", "host_failure_rate", "host_kept")
    words = F.col("n_words")
    base = (words < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * words)
    measured = measure_documents(docs, text_col).drop(text_col).withColumn("base_failed", base).withColumn(
        "failed", F.col("base_failed") | (100 * F.col("n_symbols") > MAX_SYMBOLS_PERCENT * words)
        | (100 * F.col("n_dup_lines") > MAX_DUPLICATE_LINES_PERCENT * F.col("n_lines")))
    measured = materialise(measured, "measured")
    return (measured.join(host_verdicts(measured, host_col), F.col(host_col).eqNullSafe(F.col("_host")))
            .drop("_host").withColumn("kept", ~F.col("failed") & F.col("host_kept")))
