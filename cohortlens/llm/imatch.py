"""Document fingerprints that survive editing: I-Match over random lexicon subsets.

Only terms of middling document frequency describe a document: rare ones are
often typos or names, frequent ones are in every text.  The lexicon keeps the
terms whose inverse document frequency lies in a band.  Since at least a
fixed share of all documents must hold a term, the lexicon's size has a bound
that doesn't grow with the corpus, and it can be broadcast.

A document's distinct lexicon terms are sorted, and those in each of several
random subsets of the lexicon are hashed together.  An edit changes only the
hashes of subsets whose terms it touches, so edited copies still share some.
Long texts take sparser subsets than short ones, so that a subset holds about
one term of any text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortlens.llm.stages import array_constant, bind, whole_text

MIN_SHARE, MAX_SHARE = 0.01, 0.2  # of all documents that hold a lexicon term: IDF between ln(5) and ln(100)
SUBSETS = 32  # lexicon subsets of each density
SPLIT = r"[\x00-/:-@\[-`{-\x7f]+"  # ASCII characters that aren't letters or digits part terms
# Each two neighbouring characters of scripts that don't part words are a term too.  The first look passes over most others fast.
PAIRS = r"(?=[^\x00-\u0dff])(?=([\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]{2}))"


def terms(text: Column) -> Column:
    """The distinct terms of a text as 64-bit hashes; words are lower-cased."""
    found = F.concat(F.split(F.lower(text), SPLIT), F.regexp_extract_all(text, F.lit(PAIRS), F.lit(1)))
    return F.array_distinct(F.transform(found, lambda t: F.xxhash64(t)))


def lexicon(docs: DataFrame, text: str = "text", min_share: float = MIN_SHARE, max_share: float = MAX_SHARE) -> DataFrame:
    """The terms (column term, long) held by a share of all documents between the two given."""
    total = docs.count()
    held = docs.select(F.explode(terms(whole_text(text))).alias("term")).groupBy("term").count()
    return held.filter((F.col("count") >= max(2.0, min_share * total)) & (F.col("count") <= max(2.0, max_share * total))).select("term")


def among(words: list[int]) -> Callable[[Column], Column]:
    """Tells whether a term is one of ``words``, by a look at the few that share its place in a constant table."""
    places: list[list[str]] = [[] for _ in range(len(words) or 1)]
    for word in words:
        places[word % len(places)].append(str(word))
    table = F.split(F.lit(";".join(map(",".join, places))), ";")
    return lambda term: F.find_in_set(term.cast("string"), F.get(table, F.pmod(term, F.lit(len(places))))) > 0


def subset_hashes(found: Column, one_in: Column) -> Column:
    """``one_in``, a colon and a hash for each of ``SUBSETS`` subsets that hold one in so many lexicon terms.

    A hash covers all of the sorted ``found`` terms in its subset; it is empty where there are none.
    """
    inside = F.filter(found, lambda t: F.pmod(t, one_in) < SUBSETS)

    def one(members: Column, subset: Column) -> Column:
        return bind(F.filter(members, lambda t: F.pmod(t, one_in) == subset),
                    lambda held: F.when(F.size(held) > 0, F.right(F.hex(F.xxhash64(held)), F.lit(5))).otherwise(""))
    hashes = bind(inside, lambda members: F.transform(F.sequence(F.lit(0), F.lit(SUBSETS - 1)), lambda i: one(members, i)))
    return F.concat(one_in.cast("string"), F.lit(":"), F.array_join(hashes, "-"))


def fingerprint(text: Column, words: list[int]) -> Column:
    """The subset hashes of the text's ``words`` (a lexicon) at two densities, parted by ``;``.

    The denser subsets hold between half a term and one on average (fewer in
    texts of under 16), the sparser half as many.  Texts of which one has up to twice the
    other's terms thus have a density in common.  A text without any lexicon
    term has a hash of the whole text instead, so only equal ones of that kind match.
    """
    def both(found: Column) -> Column:
        one_in = F.pow(F.lit(2.0), F.ceil(F.log2(F.greatest(F.size(found), F.lit(SUBSETS))))).cast("long")
        return F.when(F.size(found) > 0, bind(one_in, lambda n: F.concat_ws(";", subset_hashes(found, n), subset_hashes(found, 2 * n))))
    return F.coalesce(bind(F.array_sort(F.filter(terms(text), among(words))), both), F.concat(F.lit("text:"), F.lower(F.hex(F.xxhash64(text)))))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal hashes among the subsets in which either fingerprint has terms; 1 for equal fingerprints.

    Only densities that both have count; without any the likeness is 0, as one text has over twice the other's terms.
    """
    def same(_: Column, x: Column, y: Column) -> Column:
        return F.zip_with(F.split(x, "-"), F.split(y, "-"), lambda p, q: F.when((p != "") | (q != ""), p == q))
    densities = F.map_zip_with(F.str_to_map(a, F.lit(";"), F.lit(":")), F.str_to_map(b, F.lit(";"), F.lit(":")), same)
    told = F.array_compact(F.flatten(F.array_compact(F.map_values(densities))))
    return F.when(a == b, 1.0).otherwise(bind(told, lambda t: F.size(F.filter(t, lambda equal: equal)) / F.greatest(F.size(t), F.lit(1))))


def with_next(docs: DataFrame, range_rows: int = 2_000, notes: dict[str, Column] | None = None) -> DataFrame:
    """``docs`` (doc_id, text) with ``next_text``: that of the next smaller doc_id, or of the largest after the last.

    ``notes`` are further columns to work out for each row.  They come along
    as ``next_...`` too, but those are null in the last row of a range (see below).

    Null doc_ids come last, equal ones in the order of their texts.  Rows are
    dealt to ranges of doc_id, so each text moves once; the last row of a
    range finds its successor, the next range's first row, in a small table.
    """
    total = docs.count()
    parts = min(10_000, total // range_rows + 1)
    shares = [i / parts for i in range(1, parts)]
    found = docs.select(F.percentile_approx("doc_id", shares, 100_000)).first()[0] if shares else None
    bounds = sorted(set(found or []))
    part = F.size(F.filter(array_constant(bounds), lambda b: b <= F.coalesce("doc_id", F.lit(-(1 << 63))))) if bounds else F.lit(0)
    dealt = docs.withColumn("_part", part)
    tops = dealt.groupBy("_part").agg(F.max("doc_id").alias("_top"))
    firsts = (dealt.join(F.broadcast(tops.withColumnRenamed("_part", "_p")), (F.col("_part") == F.col("_p")) & F.col("doc_id").eqNullSafe(F.col("_top")))
              .groupBy("_part").agg(F.min("text").alias("_first")))
    # The table has one row per range; the range after the last is the first again.
    after = Window.orderBy(F.desc("_part"))
    firsts = (firsts.withColumn("_first", F.coalesce(F.lead("_first").over(after), F.first("_first").over(
        after.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))))
    order = Window.partitionBy("_part").orderBy(F.desc_nulls_last("doc_id"), "text")
    notes = notes or {}
    return (dealt.repartition("_part").withColumns(notes)
            .withColumns({f"next_{name}": F.lead(name).over(order) for name in ("text", *notes)})
            .join(F.broadcast(firsts), "_part")
            .withColumn("next_text", F.coalesce("next_text", "_first")).drop("_part", "_first"))


def compare_edited(docs: DataFrame) -> DataFrame:
    """Fingerprints of all documents and of an edited version of each, and how alike they are.

    The edited text has its last third replaced by the beginning of the next
    document's (by descending doc_id; the first after the last).  Returns
    doc_id, n_chars (code points), edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next: the likeness (0 to 1) of
    the fingerprint to that of the edited text and of the next document.  A
    missing text is empty; repeated rows are compared one by one.
    """
    texts = docs.select("doc_id", whole_text().alias("text"))
    words = [row["term"] for row in lexicon(texts).collect()]  # its size has a bound, see above
    size = F.length("text")
    third = F.floor(size / 3).cast("int")
    prints = (with_next(texts, notes={"fingerprint": fingerprint(F.col("text"), words)})
              .withColumn("edited", F.concat(F.substr("text", F.lit(1), size - third), F.substr("next_text", F.lit(1), third)))
              .select("doc_id", size.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"), "fingerprint",
                      fingerprint(F.col("edited"), words).alias("edited_fingerprint"),
                      F.coalesce("next_fingerprint", fingerprint(F.col("next_text"), words)).alias("next_fingerprint")))
    return (prints.withColumn("near_edited", likeness(F.col("fingerprint"), F.col("edited_fingerprint")))
            .withColumn("near_next", likeness(F.col("fingerprint"), F.col("next_fingerprint"))).drop("next_fingerprint"))
