"""Secrets in texts: sure findings by pattern, weak ones by the company they keep.

A password assignment, an access key id or a long hexadecimal number is reported
wherever it stands.  A less typical token says little alone.  It is reported when
the other parts of a credential start within the same stretch of text: an access key
id, which needs nothing but its secret, or an account name and an endpoint.

Everything is built from DataFrame functions and runs inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from regioncast.llm.quality import with_value
from regioncast.llm.shared import stored

#: Patterns in the order in which spans that start together are listed, all matched leftmost first.
#: Runs of one class of characters carry their least length in the pattern: shorter runs hold no match.
BASE = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
#: Least length of the assigned value.
LEAST_VALUE = 6
#: A token of letters and digits, too plain to report on its own.
WEAK = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{16,}={0,2}"
#: What completes a weak token to a credential that someone could use: a key id alone, or an identifier with an endpoint.
KEY_ID = r"""(?i:access_?key_?id)["']?\x20*[:=]\x20*["']?[^\s"']+"""
IDENTIFIER = r"""(?i:\b(?:user(?:name)?|login|account|client_?id))["']?\x20*[:=]\x20*["']?[^\s"']+"""
ENDPOINT = r"""(?i:\b(?:https?|ftp|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqp)://)[^\s"'<>]+"""
#: Parts of one credential start at most so many characters apart.
SCOPE = 400

SPANS = "array<struct<start:int,stop:int>>"
#: Matches that are gathered together: adding to an array copies it, so long lists are built of short ones.
BLOCK = 256


def spans(text: Column, pattern: str, group: int = 0, least: int = 0) -> Column:
    """Start and end, in code points, of the matches whose group is long enough.

    Matches and the text between them alternate, so the running sum of their
    lengths gives the positions.  It is taken block by block.
    """
    pieces = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), lambda x: F.length(x)).alias("gap"),
        F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda x: F.length(x)).alias("size"),
        F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), lambda x: F.length(x)).alias("measure"),
    )
    none = F.array().cast(SPANS)

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + piece["gap"]
        stop = start + F.coalesce(piece["size"], F.lit(0))
        found = F.concat(state["found"], F.array(F.struct(start.alias("start"), stop.alias("stop"))))
        return F.struct(
            stop.alias("at"), F.when(piece["measure"] >= least, found).otherwise(state["found"]).alias("found")
        )

    def block(state: Column, some: Column) -> Column:
        walked = F.aggregate(some, F.struct(state["at"].alias("at"), none.alias("found")), step)
        return with_value(
            walked, lambda w: F.struct(w["at"].alias("at"), F.concat(state["found"], F.array(w["found"])).alias("found"))
        )

    def blocks(all_pieces: Column) -> Column:
        first = F.sequence(F.lit(1), F.size(all_pieces), F.lit(BLOCK))
        return F.transform(first, lambda i: F.slice(all_pieces, i, BLOCK))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPANS}>").alias("found"))
    walked = F.flatten(F.aggregate(with_value(pieces, blocks), start, block)["found"])
    return F.when(F.rlike(text, F.lit(pattern)), walked).otherwise(none)


def linked(found: DataFrame) -> DataFrame:
    """The weak tokens with a key id, or an identifier and an endpoint, within their scope: ``row, linked``.

    Ordered passes over the parts of each text find what lies within the interval
    around each token, and whether another finding overlaps it, without pairing them.
    """

    def tagged(column: str, part: str, sure: bool = False) -> Column:
        return F.transform(
            column,
            lambda s: F.struct(
                s["start"].alias("start"), s["stop"].alias("stop"), F.lit(part).alias("part"), F.lit(sure).alias("sure")
            ),
        )

    parts = (
        found.filter((F.size("weak") > 0) & (F.size("endpoint") + F.size("access") + F.size("key_id") > 0))
        .select(
            "row",
            F.inline(
                F.concat(
                    tagged("weak", "weak"),
                    tagged("endpoint", "endpoint", sure=True),
                    tagged("identifier", "identifier"),
                    tagged("access", "key_id", sure=True),
                    tagged("key_id", "key_id"),
                    tagged("assign", "other", sure=True),
                    tagged("hex", "other", sure=True),
                )
            ),
        )
    )
    near = Window.partitionBy("row").orderBy("start").rangeBetween(-SCOPE, SCOPE)
    so_far = Window.partitionBy("row").orderBy("start").rangeBetween(Window.unboundedPreceding, 0)
    from_here = Window.partitionBy("row").orderBy(F.desc("start")).rangeBetween(Window.unboundedPreceding, 0)
    complete = parts.withColumns(
        {part: F.count(F.when(F.col("part") == part, 1)).over(near) for part in ("key_id", "identifier", "endpoint")}
        | {"last_stop": F.max(F.when(F.col("sure"), F.col("stop"))).over(so_far)}
    ).withColumn("next_start", F.min(F.when(F.col("sure"), F.col("start"))).over(from_here))
    complete = complete.filter("part = 'weak' and (key_id > 0 or identifier > 0 and endpoint > 0)").filter(
        "coalesce(last_stop <= start, true) and coalesce(next_start >= stop, true)"
    )
    return complete.groupBy("row").agg(F.collect_list(F.struct("start", "stop")).alias("linked"))


def secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All secrets of every text.

    Returns one row for each row of ``docs``: ``doc_id`` and, as arrays of
    ``start, stop``, the spans of ``assign``, ``access``, ``hex`` and ``linked``.
    A linked token never overlaps another finding.

    Null and empty texts have none.  Repeated rows are searched one by one.  Other
    columns are ignored; an empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_col).alias("doc_id"),
        spans(text, BASE["assign"], 1, LEAST_VALUE).alias("assign"),
        spans(text, BASE["access"]).alias("access"),
        spans(text, BASE["hex"]).alias("hex"),
        spans(text, WEAK).alias("weak"),
        spans(text, KEY_ID).alias("key_id"),
        spans(text, IDENTIFIER).alias("identifier"),
        spans(text, ENDPOINT).alias("endpoint"),
    )
    found = stored(found, "secret-parts")
    return found.join(linked(found), "row", "left").select(
        "doc_id", "assign", "access", "hex", F.coalesce("linked", F.array().cast(SPANS)).alias("linked")
    )


def listed(*kinds: str) -> Column:
    """The spans of the given columns as ``kind:start:end``, by start and then in the order given."""

    def named(kind: str, order: int) -> Column:
        return F.transform(
            kind,
            lambda s: F.struct(
                s["start"].alias("start"),
                F.lit(order).alias("order"),
                F.concat_ws(":", F.lit(kind), s["start"].cast("string"), s["stop"].cast("string")).alias("span"),
            ),
        )

    every = F.concat(*[named(kind, order) for order, kind in enumerate(kinds)])
    return F.array_join(F.transform(F.sort_array(every), lambda x: x["span"]), ",")
