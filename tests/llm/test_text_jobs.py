"""The text operators on small tables, against plain versions of them.

All texts are made up for the tests, personal data, secrets and deliberately odd
texts included."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import plain
from stepwise.llm import html_text, jobs, language, pii, quality, repeats, secrets, simhash, sketches
from stepwise.llm.components import component_of

random.seed(5)
WORDS = ["".join(random.choices("abcdefghijklmnopqrstuvwxyz", k=random.randint(2, 9))) for _ in range(900)]


def prose(n):
    return " ".join(random.choices(WORDS, k=n))


PASSAGE = prose(60)
ITEMS = [(1, PASSAGE), (2, "short item"), (3, None), (4, ""), (5, prose(20)), (5, prose(20)), (None, prose(15))]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Documents with copies, near copies, nulls, empty, long and odd texts."""
    long = prose(300)
    texts = [None, "", " \t\n", "One", long, long, long.replace(" ", "  ", 1), long + " end", "x " + PASSAGE + " y",
             prose(40) + "\n" + PASSAGE.upper(), "ab " * 150, "ab " * 90, "né à " * 60, prose(5000), PASSAGE * 3,
             "a@b.com_c@d.org, 1.2.3.4.5 300.1.1.1 and 4111 1111 1111 1111 or +1 (212) 555-0199 0001.002.3.4",
             "from 10.0.0.1 to 0.0.0.0, 000.00.0.256 and version 2.0.0.1",
             "see <|endoftext|> here", "short item", ITEMS[4][1]] + [prose(random.randint(1, 200)) for _ in range(40)]
    docs = [(7 * i - 20, text, "en", "src", 0) for i, text in enumerate(texts)]
    base = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").repartition(
        3).write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id long, text string").write.parquet(f"{base}/benchmark.parquet")
    empty = str(tmp_path_factory.mktemp("empty"))
    for name, schema in {"documents": "doc_id long, text string, lang string, source string",
                         "benchmark": "item_id long, text string", "labels": "doc_id long, quality int",
                         "pages": "page_id long, url string, html string"}.items():
        spark.createDataFrame([], schema).write.parquet(f"{empty}/{name}.parquet")
    return base, empty, [(d[0], d[1]) for d in docs]


def by_id(df):
    return {row[0]: tuple(row[1:]) for row in df.collect()}


def test_near_duplicates(spark, tables):
    base, _, docs = tables
    assert by_id(jobs.near_duplicate_groups(spark, base)) == plain.near_duplicate_groups(docs)


def test_near_links_in_a_large_cell(spark):
    prints = [(i, (i * 37) % 4096) for i in range(4096)]
    found = simhash.near_links(spark.createDataFrame(prints, "doc_id long, fingerprint long"), 4)
    assert component_of(found).where("component = 0").count() == 4095


def test_components_of_a_chain(spark):
    links = spark.range(200).selectExpr("id + 1 as a", "id as b")
    assert component_of(links).where("component = 0").count() == 200


def test_benchmark_overlap(spark, tables):
    base, _, docs = tables
    items = [("" if i is None else i, text) for i, text in ITEMS]
    assert by_id(jobs.benchmark_overlap(spark, base)) == plain.benchmark_overlap(docs, items)


def test_benchmark_in_blocks(spark, tables):
    base, _, docs = tables
    from stepwise.llm.decontamination import benchmark_hits
    read = [spark.read.parquet(f"{base}/{t}.parquet") for t in ("documents", "benchmark")]
    whole, blocks = ({r.row.doc_id: (r.n_words, r.n_hit, r.items) for r in benchmark_hits(
        *read, block_words=size).collect()} for size in (10 ** 6, 30))
    assert whole == blocks


def test_packing(spark, tables):
    base, _, docs = tables
    plain.check_packing(docs, [tuple(r) for r in jobs.packed_sequences(spark, base).collect()])


def test_repeats(spark, tables):
    base, _, docs = tables
    assert by_id(jobs.texts_without_repeats(spark, base)) == plain.without_repeats(docs)


def test_segments_of_a_common_hash_go_as_single_windows(spark, tables, monkeypatch):
    base, _, docs = tables
    sent, merge = [], repeats._repeated_spans
    monkeypatch.setattr(repeats, "GROUP_SEGMENTS", 4)
    monkeypatch.setattr(repeats, "_repeated_spans", lambda runs, length: sent.append(runs) or merge(runs, length))
    assert by_id(jobs.texts_without_repeats(spark, base)) == plain.without_repeats(docs)
    blocks = sent[0].where("block is not null").collect()
    groups = Counter(entry[0][:8] for row in blocks for _, entry in repeats.decoded(row.block))
    assert 1 < max(groups.values()) <= 4 and sent[0].where("windows is not null").count()


def test_segments_are_dealt_evenly():
    hashes = repeats.segments(prose(30_000).encode(), 100)[0]
    parts = Counter((int(h) >> 58 for h in repeats.spread(hashes)))
    assert len(parts) == 64 and max(parts.values()) < 0.04 * len(hashes)


def test_merged_runs_know_shared_prefixes():
    runs = [sorted(bytes(random.choices(b"ab", k=9)) for _ in range(n)) for n in (40, 1, 0, 77, 30)]

    def coded(run):
        for before, text in zip([b"", *run], run):
            yield next((i for i, (x, y) in enumerate(zip(before, text)) if x != y), len(before)), (text, 0, 0, 0)

    merged = list(repeats.merged_runs([coded(r) for r in runs]))
    assert [entry[0] for _, entry in merged] == sorted(sum(runs, []))


def test_personal_data(spark, tables):
    base, _, docs = tables
    found = by_id(jobs.personal_data_spans(spark, base))
    assert {doc: row[:5] for doc, row in found.items()} == plain.personal_data(docs)


def test_personal_data_in_tables_of_numbers(spark):
    """Made-up tables with many numbers, card numbers, addresses and chains of digits."""
    lines = [f"{i}, {i * 7919 % 100003} 10.{i % 300}.0.{i % 256} é{i} +49 30 {i:07d} 4111 1111 1111 {i:04d}; u{i}@example.org" for i in range(5000)]
    chains = ["".join(f"{i % 10}{' -'[i % 2]}" for i in range(n)) + "|" for n in range(1, 45)]
    docs = [(1, "\n".join(lines)), (2, "x".join(chains)), (3, " ".join(map(str, range(200000)))), (4, ", ".join(map(str, range(200000))))]
    rows = spark.createDataFrame(docs, "doc_id long, text string")
    found = pii.personal_data(rows).select(
        "row.doc_id", *[pii.count_of("base", kind) for kind in pii.PATTERNS], F.sha2(pii.listed(F.col("base")), 256),
        "base", pii.sanitised(F.col("text"), F.col("base")).alias("clean")).collect()
    assert {r[0]: tuple(r[1:6]) for r in found} == plain.personal_data(docs)
    for r in found:
        text, at, out = dict(docs)[r.doc_id], 0, []
        for span in r.base:
            if span["first"] >= at:
                out += [text[at:span["first"]], span["shown"]]
            at = max(at, span["end"])
        assert r.clean == "".join(out) + text[at:]


def test_disclosing_words_are_found_and_replaced(spark):
    rows = [(i, f"{prose(9)} {WORDS[i]} agent zorro writes from z@example.org {WORDS[-i - 1]} {prose(9)}") for i in range(8)]
    rows += [(i, prose(30)) for i in range(8, 400)]
    found = pii.personal_data(spark.createDataFrame(rows, "doc_id long, text string")).where("size(spans) > 0")
    texts = [r[0] for r in found.select(pii.sanitised(F.col("text"), F.col("spans"))).collect()]
    assert len(texts) == 8 and all("[EMAIL]" in t and "zorro" not in t and "example" not in t for t in texts)


def test_disclosing_words_in_few_contexts_and_in_copies(spark):
    sides = ["about", "after", "before", "since"]
    rows = [(i, f"{prose(12)} agent zorro z@example.org {sides[i % 4]} {prose(12)}") for i in range(60)]
    copied = f"{prose(12)} clerk bernardo b@example.org today {prose(12)}"
    rows += [(i, copied) for i in range(60, 90)] + [(i, prose(30)) for i in range(90, 900)]
    found = pii.personal_data(spark.createDataFrame(rows, "doc_id long, text string")).where("size(spans) > 0")
    texts = [r[0] for r in found.select(pii.sanitised(F.col("text"), F.col("spans"))).collect()]
    assert len(texts) == 90 and not any("zorro" in t for t in texts) and sum("bernardo" in t for t in texts) == 30


def test_sketches(spark, tables):
    base, _, docs = tables
    rows = by_id(jobs.document_sketches(spark, base))
    assert {doc: row[:2] for doc, row in rows.items()} == plain.edited_texts(docs)
    prints = {}
    for doc, text in docs:
        prints.setdefault(text or "", set()).add(rows[doc][2])
    assert all(len(p) == 1 for p in prints.values())


def test_sketch_estimates(spark):
    words = [f"w{i}" for i in range(6000)]
    pair = spark.createDataFrame([(" ".join(words[:4000]), " ".join(words[2000:]))], "a string, b string")
    hashed = pair.select(sketches.word_hashes(F.col("a")).alias("a"), sketches.word_hashes(F.col("b")).alias("b"))
    a, b = F.col("a"), F.col("b")
    both = hashed.select(sketches.shingle_sketch(a).alias("a"), sketches.shingle_sketch(b).alias("b"))
    like, within, n = both.select(sketches.resemblance(a, b), sketches.containment(a, b), sketches.distinct_shingles(a)).first()
    assert abs(like - 1 / 3) < 0.15 and abs(within - 0.5) < 0.2 and abs(n / 4000 - 1) < 0.3


def test_quality_is_learned(spark):
    # Made-up junk: one word over and over.
    rows = [(i, prose(80) if i % 3 else f"{WORDS[i]} " * 60, int(i % 3 > 0)) for i in range(300)] + [(301, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    scores = quality.scored(docs, docs.where("doc_id < 200"), keep=["quality", "doc_id"]).where("row.doc_id >= 200").collect()
    assert all(0 <= r.score <= 1 for r in scores)
    assert all((r.score >= 0.3) == bool(r.row.quality) for r in scores if r.row.quality is not None)


def test_languages_are_learned(spark):
    kinds = {"aa": "bala mora tani", "bb": "krust vlemp strond"}
    rows = [(i, " ".join(random.choices(kinds[lang].split(), k=9)), lang) for i in range(80) for lang in kinds]
    docs = spark.createDataFrame(rows + [(99, None, "aa"), (98, "12 ?!", "bb")], "doc_id long, text string, lang string")
    found = language.identified(docs, docs, language.default_pieces_file(), keep=["text", "lang"]).collect()
    assert all(r.result.language == (r.row.lang if r.row.text and r.row.text[0].isalpha() else "und") for r in found)


def test_word_probability_sums_over_all_cuts():
    import numpy as np
    model = language.PieceModel([b"a", b"b", b"ab"], np.array([[0.5], [0.25], [0.25]]))
    assert np.allclose(np.exp(model.log_probabilities([b"ab", b"aab"])), [[0.375], [0.1875]])
    rare = language.PieceModel([b"a", b"b" * 12], np.array([[1e-9, 0.5], [1e-9, 0.5]]))
    assert np.allclose(rare.log_probabilities([b"a" * 48, b"aaa" + b"b" * 12 + b"a" * 9]),
                       np.log([1e-9, 0.5]) * [[48], [13]])


def test_long_words_and_pieces_count_whole():
    import numpy as np
    pieces = {b"a": 0.3, b"b": 0.2, b"ab": 0.2, b"ba" * 7: 0.2, b"abb" * 9: 0.1}
    words = ["".join(random.choices(["a", "b", "ba" * 7, "abb" * 9], k=k)).encode() for k in (1, 2, 3, 3, 8, 15, 40)] + [b"ab" * 100]

    def plain_log(word):
        sums = [1.0]
        for end in range(1, len(word) + 1):
            sums.append(sum(p * sums[end - len(x)] for x, p in pieces.items() if word[:end].endswith(x)))
        return np.log(sums[-1])

    model = language.PieceModel(list(pieces), np.array([[p] for p in pieces.values()]))
    assert np.allclose(model.log_probabilities(words)[:, 0], [plain_log(w) for w in words])


def test_rare_languages_are_learned(spark):
    rows = [(i, "bala mora tani", "aa") for i in range(3000)] + [(-1, "krust vlemp strond", "bb")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    languages, prior, _ = language.trained(docs, language.default_pieces_file(), most_documents=20)
    assert languages == ["aa", "bb"] and round(float(prior[1]), 3) == -8.007


def test_foreign_letters_do_not_rule_out_a_language(spark):
    kinds = {"aa": "bala mora tani " * 40_000, "bb": "krust vlemp strond " * 20}
    labelled = spark.createDataFrame([(i, text, lang) for i in range(30) for lang, text in kinds.items()],
                                     "doc_id long, text string, lang string")
    docs = spark.createDataFrame([("bala mora tani " * 30 + "\u4e2d\u6587\u5b57\u6bcd" * 8,)], "text string")
    found = language.identified(docs, labelled, language.default_pieces_file(), keep=[]).first().result
    assert found.language == "aa" and found.score > 0.99


@pytest.mark.parametrize("page,text", [
    ("", ""), ("<p>Only &amp; text", "Only & text"),
    ("<nav><a href=x>Menu</a></nav><article><h1>A  title</h1><p>One<br>two<div class='ad'>Buy</div><p>Three</article>"
     "<div id=comments><p>Nice!</div><footer>End</footer>", "A title\n\nOne two\n\nThree"),
    ("<body><div class=sidebar><p>Side</div><div><p>First <b>part</b>.<p>Second.</div><script>var a='</p>'</script>",
     "First part.\n\nSecond."),
    ("<ul><li><a href=1>One</a><li><a href=2>Two</a></ul><p>Text with a <a href=3>link</a> in it.", "Text with a link in it."),
    ("<article><h2 id=related-work>Related work</h2><p id=search-results>We found a lot.</p><section id=social-effects>"
     "<p>People talk about it.</p></section><div class=share><a href=1>Send it to all of your friends</a></div></article>",
     "Related work\n\nWe found a lot.\n\nPeople talk about it."),
    ("<main><p>A long enough paragraph about the matter.</p><div class=comments><p>I have read all of this and found it to be "
     "very good indeed.</p></div><div class='advertisement'>Buy this wonderful thing today, it is cheap and good.</div><p>End.</main>",
     "A long enough paragraph about the matter.\n\nEnd."),
    ("<article><p>What it can do for all of you.</p><section id='search'><h3>Search</h3><p>It is fast.</p></section></article>",
     "What it can do for all of you.\n\nSearch\n\nIt is fast."),
    ("<p>Short.</p><nav><a href=1>A</a></nav><div class=menu>x</div><div class=menu>y</div><div class=menu>z</div>"
     "<p>" + "A much longer text. " * 30 + "</p><p><a href=2>A link</a></p><p>More.</p>",
     "Short.\n\n" + ("A much longer text. " * 30).strip() + "\n\nA link\n\nMore."),
    ("<article><section id=comments-on-the-law><p>The law is old.</p></section></article>", "The law is old."),
    ("<p>Open <!-- comment", "Open")])
def test_main_text(page, text):
    assert html_text.main_text(page) == text


def test_secret_candidates():
    # Made-up credentials.
    text = ("API_KEY=abcd1234efgh5678 password = 'hunter' Bearer abcDEFghiJKLmno https://x.org/?token=qwertyuiopas&b=1 "
            "key=\"QUJDREVGR0hJSktM=\"")
    found = [c["value"] for c in secrets.candidates(text)]
    assert found == ["abcd1234efgh5678", "hunter", "abcDEFghiJKLmno", "//x.org/", "qwertyuiopas", "QUJDREVGR0hJSktM="]


def test_secret_scan(spark):
    # Made-up tokens and numbers.
    token = lambda: "".join(random.choices("0123456789abcdef", k=40))
    rows = [(i, f'{prose(8)} token = "{token()}" {prose(5)} order {random.randint(10**15, 10**16)} {prose(3)}') for i in range(60)]
    docs = spark.createDataFrame(rows + [(99, None)], "doc_id long, text string")
    found = secrets.findings(docs, F.lit("notes"), keep=["doc_id"])
    assert found.count() == 120
    file = secrets.default_dictionary_file()
    labelled = found.where("row.doc_id < 40").withColumn("is_secret", F.length("value") == 40)
    for row in secrets.judged(found, secrets.trained(labelled, file), file).collect():
        assert (row.score > 0.5) == (len(row.value) == 40)


@pytest.mark.parametrize("job", [
    jobs.quality_scores, jobs.near_duplicate_groups, jobs.benchmark_overlap, jobs.packed_sequences, jobs.texts_without_repeats,
    jobs.personal_data_spans, jobs.document_sketches, jobs.page_texts, jobs.document_languages])
def test_empty_tables(spark, tables, job):
    assert job(spark, tables[1]).count() == 0
