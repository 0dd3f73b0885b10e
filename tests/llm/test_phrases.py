"""Collocations against a plain count of every phrase. All texts are made up for the tests."""

import os
import random
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from ballotflow.llm import phrases

SCHEMA = "doc_id long, text string, lang string, phrase string, n long"


def expected(rows, longest, least, best):
    counts, n = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            for k in range(1, longest + 1):
                counts[lang or "und"].update(" ".join(words[i:i + k]) for i in range(len(words) - k + 1))
    found = []
    for lang, c in counts.items():
        able = {p: a for p, a in c.items() if " " in p and a >= least}
        scored = []
        for phrase, a in able.items():
            if any(f" {phrase} " in f" {longer} " and b >= a for longer, b in able.items() if longer != phrase):
                continue
            words = phrase.split(" ")
            score, _, left, right = min((1000 * a * n[lang] // (c[x] * c[y]), k, c[x], c[y]) for k in range(1, len(words))
                                        for x, y in [(" ".join(words[:k]), " ".join(words[k:]))])
            scored.append((-score, -a, phrase.encode(), left, right))
        found += [(lang, i, p.decode(), -a, left, right, n[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:best], 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(4)
    words = "a b C É dd e-e 日本 g".split()
    made = [" ".join(draw.choice(words) + draw.choice(["", "", "", ".", "\n", "\t"]) for _ in range(draw.randrange(60))) for _ in range(50)]
    made += ["the old river mill"] * 6 + ["The old river\x0bmill", None, "", " .,; ", "x", "a a a a a a a a", "b " * 3000]
    return [(i, text, [None, "und", "en", "de"][i % 4], "own", 1) for i, text in enumerate(made)]


@pytest.mark.parametrize(("longest", "least", "shard"), [(5, 4, 8 << 20), (5, 3, 200), (3, 2, 1000), (2, 5, 1)])
def test_collocations_match_plain_counts(spark, rows, longest, least, shard):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = phrases.collocations(docs, longest=longest, least=least, best=40, shard_bytes=shard)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == expected(rows, longest, least, 40)


def test_stored_shards_are_read_a_few_at_a_time(spark, scratch, monkeypatch):
    long_texts = [(i, "the old river mill " * 14_000, "en", "", 0) for i in range(6)]
    monkeypatch.setattr(phrases, "run_folder", lambda *_: f"{scratch}/index")
    phrases.phrase_counts(spark.createDataFrame(long_texts, SCHEMA).coalesce(1), shard_bytes=1)
    stored = [pq.ParquetFile(f"{scratch}/index/{x}").metadata for x in os.listdir(f"{scratch}/index") if x.endswith(".parquet")]
    groups = [m.row_group(i).num_rows for m in stored for i in range(m.num_row_groups)]
    assert len(groups) > 1 and max(groups) <= phrases.GROUP_SHARDS


def test_tables_without_frequent_phrases_give_no_rows(spark):
    for rows in ([], [(1, None, None, None, None)], [(1, "once upon a time", "en", "", 0)]):
        assert phrases.collocations(spark.createDataFrame(rows, SCHEMA)).count() == 0


def test_registered_result_has_the_default_thresholds(spark, data_dir):
    found = phrases.document_phrases(spark, f"{data_dir}/sf0.001").collect()
    assert found and all(r.a >= 100 and 1 <= r.rank <= 2000 and 2 <= len(r.phrase.split(" ")) <= 5 for r in found)
