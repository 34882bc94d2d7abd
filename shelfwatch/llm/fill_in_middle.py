"""Turn documents into fill-in-the-middle training examples.

A text is a row of units: words of letters, and every other character by
itself.  One match of the whole text against a repeated group keeps where each
unit ended, which gives both their number and the places of any two cuts.  The
texts are then cut and put together by built-in functions.
"""

from __future__ import annotations

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwatch.llm.common import shielded

#: Possessive, so that the match never tries another way to split a long text.
UNITS = regex.compile(r"([A-Za-z]++|[^A-Za-z])*+")
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


@F.pandas_udf(T.StructType([T.StructField(c, T.LongType()) for c in ("n", "first", "second")]))
def cut_places(text: pd.Series, a: pd.Series, b: pd.Series) -> pd.DataFrame:
    """The number of units and the characters before two cuts, whose places among the units ``a`` and ``b`` draw."""
    rows = []
    for t, x, y in zip(text, a, b):
        ends = UNITS.fullmatch(t).ends(1)
        x, y = sorted((x % (len(ends) + 1), y % (len(ends) + 1)))
        rows.append((len(ends), ends[x - 1] if x else 0, ends[y - 1] if y else 0))
    return pd.DataFrame(rows, columns=["n", "first", "second"])


def fill_in_middle(docs: DataFrame, seed: str = "1", share: int = 90, suffix_first: int = 20, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Rearrange ``share`` percent of the texts, ``suffix_first`` percent of these with the suffix in front.

    Returns the rows of ``docs`` with the columns ``n`` (units), ``form``
    (``plain``, ``psm`` or ``spm``), ``prefix_chars`` and ``middle_chars``
    (NULL if plain) and ``output``; they replace columns of those names.

    Draws depend on ``seed`` and the id alone, so rows that repeat an id are
    drawn alike, and a NULL id counts as an empty one.  NULL texts count as
    empty.  Empty texts and texts that contain a marker stay plain.  An empty
    table gives an empty result.
    """
    added = ["n", "form", "prefix_chars", "middle_chars", "output"]

    def rearrange(d: DataFrame) -> DataFrame:
        whole = F.coalesce(F.col(text), F.lit(""))
        digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
        draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
        plain = (whole == "") | (draws[2] % 100 >= share)
        for marker in (PREFIX, SUFFIX, MIDDLE):
            plain = plain | F.contains(whole, F.lit(marker))
        form = F.when(plain, "plain").when(draws[3] % 100 < suffix_first, "spm").otherwise("psm")
        d = d.withColumns({"cuts": cut_places(whole, draws[0], draws[1]), "form": form})
        first, second = (F.col(f"cuts.{c}").cast("int") for c in ("first", "second"))
        prefix, middle = F.substr(whole, F.lit(1), first), F.substr(whole, first + 1, second - first)
        suffix = F.substr(whole, second + 1)
        output = (F.when(F.col("form") == "plain", whole)
                  .when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
                  .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle)))
        cut = F.col("form") != "plain"
        return d.withColumns({"n": F.col("cuts.n"), "prefix_chars": F.when(cut, F.col("cuts.first")),
                              "middle_chars": F.when(cut, F.col("cuts.second") - F.col("cuts.first")), "output": output})

    kept = docs.drop(*added)
    return shielded(kept, [doc_id, text], rearrange, added)


def restore(output: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` made ``output`` of; its markers occur in it once each."""
    rest, middle = F.substring_index(output, MIDDLE, 1), F.substring_index(output, MIDDLE, -1)
    after_first = F.substr(rest, F.lit(len(PREFIX) + 1))
    psm = F.concat(F.substring_index(after_first, SUFFIX, 1), middle, F.substring_index(after_first, SUFFIX, -1))
    spm = F.concat(F.substring_index(after_first, PREFIX, -1), middle, F.substring_index(after_first, PREFIX, 1))
    return F.when(form == "plain", output).when(form == "psm", psm).otherwise(spm)
