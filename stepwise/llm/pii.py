"""Finding and removing personal data, and the words that give it away.

Contact and payment data are found by their form.  Words that stand near one of
them are weighed by information theory: over the whole corpus, the pointwise
mutual information of word and datum is the part of the datum's information
content that the word discloses.  Words that disclose most of it are removed
with it, and words that disclose much are generalised.  Everything is built-in
Spark expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepwise.llm.common import stored

_LOCAL = r"A-Za-z0-9._%+-"
#: In this order spans with equal starts are listed.  A run of characters is
#: entered at its start or where the last match ended, which finds what a scan
#: of every character would, in linear time.
PATTERNS = {
    "email": rf"(?:(?<![{_LOCAL}])|\G)[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){13,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A character that every match of the kind contains.
_HINTS = {"email": "@", "ip": ".", "card": None, "phone": "+"}
KINDS = [*PATTERNS, "term"]
_WORD = r"[\p{L}]{3,}+"
CONTEXT_CHARS = 60
#: Items of an array that are gone through at a time.
BLOCK = 256


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    places = F.sequence(F.lit(1), F.length(digits))
    doubled = F.transform(places, lambda i: F.substring(F.reverse(digits), i, F.lit(1)).cast("int")
                          * (2 - i % 2))
    total = F.aggregate(doubled, F.lit(0), lambda s, x: s + F.when(x > 9, x - 9).otherwise(x))
    return total % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    n = F.length(_digits(value))
    if kind == "ip":
        return value.rlike(r"^(?:0*+[0-9]{0,3}\.){3}0*+[0-9]{0,3}$") & ~F.exists(
            F.split(value, r"\."), lambda part: F.regexp_replace(part, "^0+(?=[0-9])", "").cast("int") > 255)
    if kind == "card":
        return passes_luhn(_digits(value))
    return n.between(10, 15) if kind == "phone" else F.lit(True)


def _held(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _walked(items: Column, out: str, step: Callable[[Column, Column, Column], tuple[Column, Column]],
            around: Callable[[Column, Column], Column] = lambda at, block: at) -> Column:
    """Go through an array with a running place ``at``, from 0: ``step(at, item,
    around)`` gives the next place and the item's result, of type ``out``.

    Appending copies what is there, and places in a text are counted from its start.
    So items are taken in blocks, each with results of its own and with what
    ``around(at, block)`` cuts out of the text for it; time is then nearly in
    proportion to the items."""
    def empty(kind: str) -> Column:
        return F.array().cast(f"array<{kind}>").alias("out")

    def add_block(state: Column, block: Column) -> Column:
        def one(near: Column) -> Column:
            def add(inner: Column, item: Column) -> Column:
                at, result = step(inner["at"], item, near)
                return F.struct(at.alias("at"), F.concat(inner["out"], F.array(result)).alias("out"))

            return F.aggregate(block, F.struct(state["at"].alias("at"), empty(out)), add)

        return _held(_held(around(state["at"], block), one), lambda done: F.struct(
            done["at"].alias("at"), F.concat(state["out"], F.array(done["out"])).alias("out")))

    def blocks(held: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.greatest(F.size(held), F.lit(1)), F.lit(BLOCK)),
                           lambda at: F.slice(held, at, F.lit(BLOCK)))

    return F.aggregate(_held(items, blocks), F.struct(F.lit(0).alias("at"), empty(f"array<{out}>")), add_block,
                       lambda state: F.flatten(state["out"]))


def _matches(text: Column, pattern: str) -> Column:
    """All matches as structs of ``value`` and its code points' ``first`` and
    ``end``: the matches and what stands between them alternate."""
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split(text, pattern), F.length)

    def place(at: Column, pair: Column, _: Column) -> tuple[Column, Column]:
        first = at + pair["gap"]
        end = first + F.length(pair["value"])
        return end, F.struct(pair["value"].alias("value"), first.alias("first"), end.alias("end"))

    pairs = F.filter(F.arrays_zip(values.alias("value"), gaps.alias("gap")),
                     lambda p: p["value"].isNotNull())
    return _walked(pairs, "struct<value:string,first:int,end:int>", place)


def _spans_of(text: Column, kind: str) -> Column:
    """Valid spans of one kind, as structs that sort as spans are listed."""
    pattern, hint = PATTERNS[kind], _HINTS[kind]
    likely = text.contains(hint) if hint else F.lit(True)
    found = F.when(likely & text.rlike(pattern), _matches(text, pattern))
    kept = F.filter(found, lambda m: _valid(kind, m["value"]))
    return F.coalesce(F.transform(kept, lambda m: F.struct(
        m["first"].alias("first"), F.lit(KINDS.index(kind)).alias("kind"), m["end"].alias("end"),
        m["value"].alias("value"))), F.array().cast(
            "array<struct<first:int,kind:int,end:int,value:string>>"))


def base_spans(text: Column) -> Column:
    """All spans found by form, by start and then kind."""
    return F.array_sort(F.concat(*[_spans_of(text, kind) for kind in PATTERNS]))


def _surroundings(text: Column, spans: Column) -> Column:
    """For each span its ``datum`` and the text right before and after it, with
    the places where these begin."""
    def around(at: Column, block: Column) -> Column:
        start = F.greatest(F.get(block, F.lit(0))["first"] - CONTEXT_CHARS, F.lit(0))
        end = F.array_max(F.transform(block, lambda s: s["end"])) + CONTEXT_CHARS
        return F.struct(start.alias("start"), F.substring(text, start + 1, end - start).alias("part"))

    def cut(at: Column, span: Column, near: Column) -> tuple[Column, Column]:
        before = F.greatest(span["first"] - CONTEXT_CHARS, F.lit(0))
        return at, F.struct(
            F.concat_ws(":", span["kind"], span["value"]).alias("datum"), before.alias("before"), span["end"].alias("end"),
            F.substring(near["part"], before - near["start"] + 1, span["first"] - before).alias("left"),
            F.substring(near["part"], span["end"] - near["start"] + 1, F.lit(CONTEXT_CHARS)).alias("right"))

    return _walked(spans, "struct<datum:string,before:int,end:int,left:string,right:string>", cut, around)


def _words_from(part: Column, at: Column) -> Column:
    """The words in a part of a text that begins at ``at``, with their place in the whole."""
    return F.transform(_matches(part, _WORD), lambda w: F.struct(
        F.lower(w["value"]).alias("term"), (w["first"] + at).alias("first"), (w["end"] + at).alias("end")))


def disclosing_terms(docs: DataFrame, least_contexts: int, generalise_at: float) -> DataFrame:
    """``(key, terms)``: the places of words that disclose a datum near them.

    For a datum e and a word t near it, ``pmi(e; t) / -log2 p(e)`` is the share
    of e's information that t gives away, with probabilities over documents.
    Words from ``generalise_at`` on count if they stand near the datum in at
    least ``least_contexts`` contexts (the words right before and after it).
    Documents that only repeat a passage around the datum are left out of the
    probabilities, so that copies don't vouch for each other.
    """
    near = docs.where(F.size("spans") > 0).select(
        "key", F.explode(_surroundings(F.col("text"), F.col("spans"))).alias("near")).select(
        "key", "near.datum", _words_from(F.col("near.left"), F.col("near.before")).alias("left"),
        _words_from(F.col("near.right"), F.col("near.end")).alias("right"))
    near = stored(near.select("key", "datum", F.concat("left", "right").alias("words"), F.xxhash64(
        F.try_element_at("left", F.lit(-1))["term"], F.get("right", 0)["term"]).alias("context"), F.xxhash64(
        F.col("left.term"), F.col("right.term")).alias("passage")), "data-contexts")
    # Each passage counts for the first document that has it.
    sources = near.groupBy("datum", "passage").agg(F.min("key").alias("source"))
    near = stored(near.join(sources, ["datum", "passage"]).drop("passage"), "data-passages")
    docs_with = F.countDistinct("source")
    repeats = F.countDistinct("key") - docs_with
    repeated = near.groupBy("datum").agg(
        F.countDistinct("context").alias("contexts"), docs_with.alias("datum_docs"), repeats.alias("datum_repeats")
        ).where(F.col("contexts") >= least_contexts).drop("contexts")
    words = near.join(repeated, "datum").select(
        "key", "source", "datum", "datum_docs", "datum_repeats", "context", F.explode("words").alias("word"))
    together = stored(words.groupBy("datum", "datum_docs", "datum_repeats", F.col("word.term").alias("term")).agg(
        F.countDistinct("context").alias("contexts"), docs_with.alias("both_docs"), repeats.alias("both_repeats"))
        .where(F.col("contexts") >= least_contexts), "data-terms")
    terms = docs.select(F.explode(F.array_distinct(F.regexp_extract_all(
        F.lower("text"), F.lit(_WORD), F.lit(0)))).alias("term"))
    frequency = terms.groupBy("term").agg(F.count("*").alias("term_docs"))
    total = docs.agg(F.count("*").alias("n")).first()["n"]
    others = F.lit(float(total)) - F.col("datum_repeats")
    # A word cut off at the edge of a passage may stand in fewer documents as a whole one.
    term_docs = F.greatest(F.col("term_docs") - F.col("both_repeats"), F.col("both_docs"))
    share = F.try_divide(F.log2(others * F.col("both_docs") / F.col("datum_docs") / term_docs),
                         F.log2(others / F.col("datum_docs")))
    strong = together.join(frequency, "term").withColumn("share", share).where(
        F.col("share") >= generalise_at).select("datum", "term", "share")
    return (words.select("key", "datum", "word.*").join(strong, ["datum", "term"])
            .groupBy("key").agg(F.collect_set(F.struct(
                "first", F.lit(KINDS.index("term")).alias("kind"), "end", "term", "share")).alias("terms")))


def personal_data(docs: DataFrame, least_contexts: int = 3, generalise_at: float = 0.5,
                  remove_at: float = 0.9) -> DataFrame:
    """Struct ``row`` with the columns of ``docs``, ``text`` (a null one is
    empty), ``base`` (spans found by form) and ``spans`` (those and the
    disclosing words), each span with ``first``, ``kind`` (place in ``KINDS``),
    ``end`` and ``shown``, what a sanitised text has in its place."""
    texts = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"),
                        F.coalesce(docs["text"].cast("string"), F.lit("")).alias("text"))
    found = texts.withColumn("spans", base_spans(F.col("text"))).withColumn(
        "key", F.xxhash64("row.doc_id", "text"))
    terms = stored(disclosing_terms(found, least_contexts, generalise_at), "disclosing-terms")
    names = F.array(*[F.lit(f"[{kind.upper()}]") for kind in KINDS])
    base = F.transform("spans", lambda s: F.struct(
        s["first"].alias("first"), s["kind"].alias("kind"), s["end"].alias("end"),
        F.get(names, s["kind"]).alias("shown")))
    more = F.transform("terms", lambda s: F.struct(
        s["first"].alias("first"), s["kind"].alias("kind"), s["end"].alias("end"),
        F.when(s["share"] >= remove_at, F.lit("")).otherwise(F.get(names, s["kind"])).alias("shown")))
    return found.join(terms, "key", "left").select("row", "text", base.alias("base"), F.when(
        F.col("terms").isNull(), base).otherwise(F.array_sort(F.concat(base, more))).alias("spans"))


def count_of(spans: str, kind: str) -> Column:
    """How many of the spans are of this kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("bigint")


def listed(spans: Column) -> Column:
    """Spans as ``kind:first:end``, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["first"], s["end"])), ",")


def sanitised(text: Column, spans: Column) -> Column:
    """The text with each span replaced by what is shown for it; a span that
    begins inside an earlier one goes with that one."""
    def around(at: Column, block: Column) -> Column:
        size = F.greatest(F.element_at(block, -1)["first"] - at, F.lit(0))
        return F.struct(at.alias("start"), F.substring(text, at + 1, size).alias("part"))

    def replace(at: Column, span: Column, near: Column) -> tuple[Column, Column]:
        kept = F.substring(near["part"], at - near["start"] + 1, span["first"] - at)
        return F.greatest(at, span["end"]), F.when(span["first"] >= at, F.concat(kept, span["shown"])).otherwise("")

    done = F.array_join(_walked(spans, "string", replace, around), "")
    rest = F.aggregate(spans, F.lit(0), lambda at, s: F.greatest(at, s["end"]))
    return F.when(F.size(spans) == 0, text).otherwise(
        F.concat(done, F.substring(text, rest + 1, F.length(text))))
