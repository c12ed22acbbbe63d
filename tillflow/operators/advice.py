"""Advice replies split into numbered, bullet and plain sections with headers.

A reply's paragraphs are separated by a blank line (two line feeds).  Each
paragraph is trimmed; a paragraph starting ``1.`` to ``5.`` is *numbered*,
one starting ``-``, ``•`` or ``*`` is a *bullet* (that character removed),
anything else is *plain*.  The header is the text between the first ``**``
and the next ``**:``; failing that, the text before the first colon when it
is shorter than 80 characters and holds no period.  Everything runs as
built-in string functions on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow import MERCHANT

PARAGRAPH_BREAK = "\n\n"
BULLETS = ["-", "•", "*"]
MAX_HEADER_CHARS = 80


def strip(c: Column) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def paragraphs(body: Column) -> Column:
    """Non-empty trimmed paragraphs of a body, in order."""
    return F.filter(F.transform(F.split(body, PARAGRAPH_BREAK, -1), strip), lambda p: p != "")


def advice_sections(texts: DataFrame) -> DataFrame:
    """One row per paragraph of each stored reply, with kind, number, header and body."""
    exploded = texts.select("text_id", MERCHANT,
                            F.posexplode(paragraphs(F.col("body"))).alias("pos", "p"))
    p = F.col("p")
    numbered = p.rlike(r"^[1-5]\.")
    bullet = F.substring(p, 1, 1).isin(*BULLETS)
    kind = F.when(numbered, "numbered").when(bullet, "bullet").otherwise("plain")
    content = (F.when(numbered, strip(F.expr("substring(p, instr(p, '.') + 1)")))
               .when(bullet, strip(F.expr("substring(p, 2)")))
               .otherwise(p))
    staged = (exploded.select(
        "text_id", MERCHANT, (F.col("pos") + 1).cast("int").alias("position"),
        kind.alias("kind"),
        F.when(numbered, F.substring(p, 1, 1).cast("int")).alias("number"),
        content.alias("c"))
        .withColumn("s", F.expr("instr(c, '**')"))
        .withColumn("e", F.expr("locate('**:', c, s)")))
    c = F.col("c")
    bold = c.contains("**") & c.contains("**:")
    before = strip(F.substring_index(c, ":", 1))
    colon_header = c.contains(":") & (F.length(before) < MAX_HEADER_CHARS) & ~before.contains(".")
    header = (F.when(bold, strip(F.expr("substring(c, s + 2, greatest(e - s - 2, 0))")))
              .when(colon_header, F.regexp_replace(before, r"\*\*", "")))
    body = (F.when(bold, strip(F.expr("substring(c, e + 3)")))
            .when(colon_header, strip(F.expr("substring(c, instr(c, ':') + 1)")))
            .otherwise(F.regexp_replace(c, r"\*\*", "")))
    return staged.select("text_id", MERCHANT, "position", "kind", "number",
                         header.alias("header"), body.alias("body"))
