"""Each operator against a brute-force version, a round trip or held-out rows. All texts are made up for the tests."""

import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ballotflow.llm import (
    decontaminate, language, near_duplicates, page_text, quality_scores, range_coder, shards, source_mix, token_counts, token_files,
    vector_search,
)

WORDS = "river stone cloud green walk seven paper light house under road music table winter bread quiet field north glass story".split()


def texts(n: int, seed: int = 1) -> list[str]:
    draw = random.Random(seed)
    return [" ".join(draw.choice(WORDS) + str(draw.randrange(30)) for _ in range(draw.randrange(1, 120))) for _ in range(n)]


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    """Texts with near copies, exact copies, a passage in many texts, and odd rows."""
    draw, found = random.Random(3), texts(60)
    for base in found[:12]:
        words = base.split()
        for _ in range(4):
            copy = list(words)
            copy[draw.randrange(len(copy))] = "changed"
            found.append(" ".join(copy))
    passage = " ".join(texts(1, 9)[0].split()[:40])
    found += [f"{passage} {x}" for x in texts(15, 5)] + found[:3] + ["", None, "  \t ", "one two", "One TWO", "x" * 50_000, "ÉTÉ été, ok"]
    return [(i, x, "en", f"s{i % 3}" if i % 7 else None, len(x or "")) for i, x in enumerate(found)]


@pytest.fixture(scope="module")
def docs(spark, corpus):
    return spark.createDataFrame(corpus, "doc_id long, text string, lang string, source string, n_chars long").repartition(5)


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def test_near_duplicates_match_all_pairs(docs, corpus):
    sets = {}
    for i, text, *_ in corpus:
        w = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets[i] = {tuple(w[k:k + 5]) for k in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set()
    root = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) > 0:
                low, high = sorted((root[i], root[j]))
                root = {k: low if v == high else v for k, v in root.items()}
    got = near_duplicates.near_duplicate_components(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), root[i]) for i in sets}
    kept = near_duplicates.drop_near_duplicates(docs.withColumn("component_id", F.lit("own")))
    assert {r.doc_id for r in kept.collect()} == set(root.values()) and kept.columns[-1] == "component_id"


def test_hot_shingle_is_written_in_chunks_that_share_a_head(monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE", 4)
    rows = [(1, 5)] + [(2, k) for k in range(11)] + [(3, 1), (3, 2)]
    batches = [pa.RecordBatch.from_pylist([{"shingle": a, "set_id": b} for a, b in rows[i:i + 3]]) for i in range(0, len(rows), 3)]
    tiles = [t for b in near_duplicates._tiles(iter(batches)) for t in b.to_pylist()]
    hot = [t["sets"] for t in tiles if t["run"] == 2]
    assert len(hot) > 1 and all(t[0] == 0 for t in hot) and {x for t in hot for x in t} == set(range(11))
    assert [t["sets"] for t in tiles if t["run"] is None] == [[1, 2]]


def test_benchmark_words_match_brute_force(spark, docs, corpus):
    items = [(1, corpus[5][1]), (2, "one TWO"), (3, None), (None, corpus[8][1]), (10, corpus[5][1])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = []
    for name, text in items:
        w = word.findall(lower(text))
        size = min(13, len(w))
        windows += [(tuple(w[k:k + size]), name) for k in range(len(w) - size + 1) if size]
    for limit in (decontaminate.BROADCAST_WINDOWS, 20):  # at once, and in several scans
        got = {r.doc_id: r for r in decontaminate.mark_benchmark_words(docs, benchmark, broadcast_windows=limit).collect()}
        for i, text, *_ in corpus:
            w, hit, names = word.findall(lower(text)), set(), set()
            for run, name in windows:
                for k in range(len(w) - len(run) + 1):
                    if tuple(w[k:k + len(run)]) == run:
                        hit |= set(range(k, k + len(run)))
                        names.add(name)
            assert (got[i]._n_words, got[i]._hit_words, got[i]._items) == (len(w), sorted(hit), sorted(str(x) for x in names - {None}))
    left = {r.doc_id for r in decontaminate.remove_contaminated(docs, benchmark).collect()}
    assert 5 not in left and 8 not in left and 20 in left
    cut = {r.doc_id: r.text for r in decontaminate.cut_benchmark_spans(docs, benchmark).collect()}
    assert cut[5] == "" and cut[20] == corpus[20][1]


@pytest.mark.parametrize("block", [16_384, 3])
def test_top_vectors_match_brute_force(spark, block):
    draw = np.random.default_rng(2)
    rows = [(i, draw.normal(size=6).round(2).tolist()) for i in range(80)] + [(i, [0.5] * 6) for i in range(80, 95)]
    odd = [(200, None), (201, [1.0, None] + [0.0] * 4), (202, [float("nan")] * 6), (203, [float("inf")] * 6), (204, []), (205, [1.0, 2.0])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").repartition(4)
    codes = {i: np.floor(256 * np.array(x, np.float32).astype(float)).astype(int) for i, x in rows}
    expected = []
    for q in range(0, 95, 10):
        best = sorted((-int(codes[q] @ codes[i]), i) for i in codes if i != q)[:5]
        expected += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    got = vector_search.top_k(vectors, vectors.where("vec_id % 10 = 0"), query_block=block)
    assert sorted(map(tuple, got.collect())) == expected


def page(main: str) -> str:
    return (f'<html><head><title>T</title><style>p{{}}</style></head><body class="with-sidebar"><header>Site</header><nav><a href=/>Home</a></nav>'
            f'<div class="cookie-notice">We use cookies</div>{main}<div id="sidebar">More</div><footer>&copy; Site</footer></body></html>')


def test_article_parts_stay_whatever_their_names():
    parts = ['<header class="entry-header"><h1>The title</h1></header>', '<div class="article-header">By a writer</div>',
             '<h2 id="comments">Comments by the minister</h2>', '<h2 id="related-work">Related work</h2>', '<p class="share-price">The price fell.</p>',
             '<blockquote class="reply">No, she said.</blockquote>']
    gone = '<div class="comments"><p>First!</p></div><aside>More</aside><div class="advert"><p>Buy</p></div><nav class="menu"><p>Home</p></nav>'
    kept = " ".join(re.sub("<[^>]+>", "", x) for x in parts)
    assert page_text.Page(f"<body><header>Site</header><article>{''.join(parts)}{gone}</article><footer>End</footer></body>").text([]) == kept


def test_language_stage_returns_clashing_columns_unchanged(spark, docs):
    own = docs.selectExpr("*", "'a' as _text", "'b' as _declared", "'c' as language", "7 as _scores")
    rows = language.keep_identified(own).collect()
    assert rows and {(r._text, r._declared, r.language, r._scores) for r in rows} == {("a", "b", "c", 7)}
    assert rows[0].__fields__ == own.columns and {r.text for r in rows} <= {r.text for r in docs.collect()}


def test_page_text_keeps_the_article_alone():
    body = ('<article><header><h1>Title &amp; more</h1></header><p>One <b>bold</b>ly<br>two<p>three\n  four<script>var a="</p>"</script>'
            '<form>Search</form><aside>Ad</aside></article><section class="comments"><article class="comment"><p>A long reader comment, longer than it all'
            '</article></section>')
    assert page_text.Page(page(body)).text([]) == "Title & more One boldly two three four"
    assert page_text.Page(page('<div class="post-content"><p>Only this text</div>')).text([]) == "Only this text"
    assert page_text.Page("plain text < 3").text([]) == "plain text < 3"


@pytest.mark.parametrize("part", ['<div class="post-content">{}</div>', "<article>{}</article>", '<div class="row"><div class="post-content">{}</div></div>'])
def test_an_article_in_several_containers_is_whole(part):
    first, second = "first " * 60, "second " * 40
    found = page_text.Page(page(part.format(first) + '<div class="advert">Buy this</div>' + part.format(second)))
    own = found.path(found.container()[0])
    for paths in ([], [own]):
        assert found.text(paths).split() == (first + second).split()


def test_hosts_agree_on_a_container(spark):
    rows = [(i, "https://a.example/x", page(f'<div class="box{i}"><p>{"story " * 50}</p></div>')) for i in range(5)]
    rows.append((9, "https://a.example/y", page(f'<div class="box9"><p>short</p></div><div class="links">{"other " * 90}</div>')))
    rows += [(10, None, page("<article>alone</article>")), (11, "https://b.example", None), (12, "no url", "")]
    got = {r.page_id: r.text for r in page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[0] == " ".join(["story"] * 50) and got[9] == "short" and (got[10], got[11], got[12]) == ("alone", "", "")


def test_coded_blocks_return_the_same_ids():
    draw = np.random.default_rng(4)
    for ids in (draw.zipf(1.3, 9000) % 50_000, draw.integers(0, 1 << 32, 3000), np.full(5000, 7), np.arange(1), np.zeros(0)):
        ids = ids.astype(np.uint32)
        assert np.array_equal(range_coder.decode_blocks(range_coder.encode_blocks(ids, 512)), ids)
    coded = bytearray(range_coder.encode_blocks(np.arange(4000, dtype=np.uint32)))
    coded[40] ^= 1  # deliberately damaged
    with pytest.raises(ValueError):
        range_coder.decode_blocks(bytes(coded))


def test_contexts_and_recent_ids_shorten_the_code():
    draw = np.random.default_rng(4)
    followed = np.resize(draw.permutation(40_000)[:300], 20_000)  # the last id decides the next one
    drawn = draw.choice(draw.permutation(40_000)[:100], 20_000)  # few ids without any order
    for ids, bits in ((followed, 5), (drawn, 9.5)):
        coded = range_coder.encode_blocks(ids)
        assert np.array_equal(range_coder.decode_blocks(coded), ids)
        assert 8 * len(coded) < bits * len(ids)


def test_token_files_hold_every_document(spark, docs, corpus, scratch):
    import os

    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER))
    token_files.write_token_files(docs, f"{scratch}/tokens")
    got = sorted(token_files.read_token_files(spark, f"{scratch}/tokens", with_ids=True).collect())
    start = 0
    for row, (i, text, *_) in zip(got, corpus, strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert tuple(row) == (i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()), ids)
        start += len(ids)


def test_documents_that_cross_flat_files_are_counted_once(spark, tmp_path):
    flat = np.array([5, 6, 0, 0, 7, 7, 7, 7, 7, 0, 8, 0, 9], "<u2")
    for name, part in zip("abcde", np.split(flat, [2, 5, 5, 8]), strict=True):
        part.tofile(tmp_path / f"{name}.bin")
    got = sorted(token_counts.count_document_tokens(spark, str(tmp_path), 0).collect())
    assert [(r.document, r.start, r.n_tokens, r.finished) for r in got] == [(0, 0, 3, True), (1, 3, 1, True), (2, 4, 6, True), (3, 10, 2, True), (4, 12, 1, False)]
    assert token_counts.end_positions(flat, 0, 4).tolist() == [2, 3, 9, 11]


def test_flat_files_are_read_in_ranges(spark, tmp_path):
    with open(tmp_path / "large.bin", "wb") as file:  # made up: 3 GB of zeros without blocks on disk, but for two end ids
        for at in (2_500_000_000, 3_000_000_000):
            file.seek(at)
            file.write(b"\x07\x00")
    got = sorted(token_counts.count_document_tokens(spark, str(tmp_path), 7).collect())
    assert [(r.document, r.start, r.n_tokens, r.finished) for r in got] == [(0, 0, 1_250_000_001, True), (1, 1_250_000_001, 250_000_000, True)]


@pytest.mark.parametrize("range_ids", [1, 3, None])
def test_counts_do_not_depend_on_the_ranges(spark, tmp_path, monkeypatch, range_ids):
    def unknown(path):
        raise OSError(f"{path} is in a store that only Spark opens")

    if range_ids is None:
        monkeypatch.setattr(token_counts.zipmembers, "storage", unknown)
    flat = np.array([5, 6, 0, 0, 7, 8, 9, 1, 2, 0, 3, 0, 4], "<u2")
    for name, part in zip("abc", np.split(flat, [7, 7]), strict=True):
        part.tofile(tmp_path / f"{name}.bin")
    got = sorted(token_counts.count_document_tokens(spark, str(tmp_path), 0, range_ids=range_ids or 1).collect())
    assert [(r.document, r.start, r.n_tokens, r.finished) for r in got] == [(0, 0, 3, True), (1, 3, 1, True), (2, 4, 6, True), (3, 10, 2, True), (4, 12, 1, False)]


def test_shards_are_equal_and_gapless(docs, corpus):
    got = shards.shard_documents(docs.where("length(text) < 5000 or text is null"), 4).toPandas()
    size = got.groupby("shard")["size"].sum()
    assert len(size) == 4 and size.max() - size.min() < 2 * got["size"].max()
    assert all(sorted(x) == list(range(len(x))) for _, x in got.groupby("shard")["slot"])
    assert len(got) == len(corpus) - 1


def test_one_text_in_most_rows_is_split_evenly(spark):
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, "same text").otherwise(F.concat(F.lit("text "), "id")).alias("text"))
    size = shards.shard_documents(rows, 7).groupBy("shard").agg(F.sum("size").alias("s")).toPandas()["s"]
    assert len(size) == 7 and size.max() / size.min() < 1.03


def test_larger_shards_are_numbered_in_more_pieces(spark):
    rows = spark.range(4000).select(F.when(F.col("id") % 3 > 0, "same").otherwise(F.col("id").cast("string")).alias("text"), "id")
    sized = rows.select(F.xxhash64("text").alias("high"), F.xxhash64("id").alias("low"), F.lit(100).cast("long").alias("size"))
    for piece_bytes, least, most in ((400_000, 4, 4), (10_000, 40, 40), (2_000, 190, 200)):
        boundaries, pieces = shards.find_boundaries(sized, 4, piece_bytes=piece_bytes)
        assert len(boundaries) == 3 and least <= len(pieces) <= most
        assert max(np.diff([*sorted(pieces.values()), 4000])) * 100 <= 1.5 * min(piece_bytes, 100_000) + 100


def test_copies_go_by_id_and_text(spark):
    long, other = "one two three four five six seven", "a wholly different text that nobody else wrote"
    rows = [(1, long), (2, long), (2, other), (3, "short"), (3, "short"), (None, long), (None, "x y"), (None, "x y"), (4, None), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("copy_id", F.lit(0))
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    got = sorted(((r.doc_id, r.text) for r in kept.collect()), key=str)
    assert got == sorted([(1, long), (2, other), (3, "short"), (None, "x y"), (4, None), (4, None), (5, "")], key=str)


def test_mix_repeats_small_sources_up_to_the_limit(spark):
    rows = spark.range(1300).select(
        F.col("id").alias("doc_id"), F.lit("five words in each text").alias("text"), F.when(F.col("id") < 1000, "large").when(F.col("id") < 1200, "small").alias("source"))
    mixed = source_mix.mix_sources(rows, repetition=2.0)
    count = {r[0]: r[1] for r in mixed.groupBy("source").count().collect()}
    assert count["large"] == 1000 and count[None] == 200 and 200 < count["small"] < 400
    assert mixed.select("doc_id").distinct().count() == 1300
    even = {r[0]: r[1] for r in source_mix.mix_sources(rows, entropy=float(np.log(3)), budget=3000).groupBy("source").count().collect()}
    assert all(abs(n - 200) <= 1 for n in even.values())


def test_quality_is_learned_from_pairs():
    good = texts(300, 11)
    bad = [" ".join([x.split()[0]] * 30) if i % 2 else x.upper() + " !!" for i, x in enumerate(texts(300, 12))]
    x, y = quality_scores.features(pa.array(good + bad)), np.repeat([1, 0], 300)
    learn = np.arange(600) % 3 > 0
    right = (quality_scores.fit_pairs(x[learn], y[learn]).scores(x[~learn]) >= quality_scores.THRESHOLD) == y[~learn]
    assert right.mean() > 0.95
    with pytest.raises(ValueError):
        quality_scores.fit_pairs(x[:10], y[:10])


def test_language_weighs_all_evidence(spark):
    english, german = "the river and the house with this story ", "der Fluss und das Haus mit einer Geschichte "
    rows = [(i, english * 4, "en", "a.example") for i in range(20)] + [(100 + i, german * 4, "de-DE", "b.example") for i in range(20)]
    rows += [(200, german * 4, "en", "b.example"), (201, english * 4, None, None), (202, "ok", None, "b.example"), (203, "123 !!", "en", "a.example"), (204, None, "en", None)]
    found = spark.createDataFrame(rows, "id long, text string, lang string, host string")
    got = {r.id: r.language for r in language.identify_language(found, text="text", declared="lang", host=F.col("host")).collect()}
    assert {got[i] for i in range(20)} == {"en"} and {got[100 + i] for i in range(20)} == {"de"}
    assert [got[i] for i in range(200, 205)] == ["de", "en", "de", "und", "und"]


def test_a_language_that_one_row_declares_is_kept(spark):
    english, greek = "the river and the house with this story ", "το ποτάμι και το σπίτι με αυτή την ιστορία "
    rows = [(i, f"{english * 4}{i}", "en", "a") for i in range(30)]
    rows += [(100, greek * 3, "el", "a"), (101, english * 300, "xx", "a"), (102, english, "yy", "a"), (103, english, "und", "a")]
    found = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    got = {r.doc_id: r.lang for r in language.keep_identified(found).collect()}
    assert len(got) == len(rows) and got.pop(100) == "el" and set(got.values()) == {"en"}


def test_empty_tables(spark, docs):
    none, benchmark = docs.limit(0), spark.createDataFrame([], "item_id long, text string")
    assert near_duplicates.near_duplicate_components(none).count() == 0
    assert decontaminate.remove_contaminated(none, benchmark).count() == 0
    assert decontaminate.remove_contaminated(docs, benchmark).count() == docs.count()
    assert language.keep_identified(none).count() == 0
    assert source_mix.mix_sources(none, repetition=2.0).count() == 0
    assert shards.shard_documents(none).count() == 0
    assert page_text.extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vector_search.top_k(vectors, vectors).count() == 0


def test_pipeline_keeps_one_copy_of_every_clean_document(spark, docs, corpus, scratch):
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, corpus[20][1])], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    got = corpus_pipeline.run(spark, scratch)
    left = {r.doc_id for r in got.collect()}
    assert set(docs.columns) < set(got.columns) and 20 not in left and {12, 30, 40} <= left
    assert not left & {r[0] for r in corpus if not (r[1] or "").strip()}
