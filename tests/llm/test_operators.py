"""Corpus operators against plain versions on rows the tests build."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from barlake.llm import (
    boilerplate, components, compression, contamination, exact_duplicates, language, mixing, near_duplicates, queries, secrets, sharding, toxicity,
)


def _lower(text):
    return re.sub("[A-Z]", lambda m: m.group().lower(), text or "")


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", _lower(text))


def _docs(spark, texts, **more):
    rows = [(i, t, *[v[i] for v in more.values()]) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, ", ".join(["doc_id bigint, text string", *[f"{k} string" for k in more]]))


def _invented(rng, words, vocabulary=400):
    return [f"w{int(rng.paretovariate(0.6)) % vocabulary}" for _ in range(words)]


def _plain_groups(texts, width, percent):
    sets = []
    for t in texts:
        w = _words(t)
        sets.append({tuple(w[i : i + width]) for i in range(len(w) - width + 1)} if len(w) >= width else {tuple(w)} if w else set())
    label = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return [(len(s), c) for s, c in zip(sets, label)]


@pytest.mark.parametrize("in_one_task", [1_000_000, -1])
def test_components_equal_a_plain_search(spark, monkeypatch, in_one_task):
    monkeypatch.setattr(components, "LINKS_IN_ONE_TASK", in_one_task)
    rng = random.Random(11)
    # A long chain, a star, a ring, stray pairs, and links that count for nothing.
    links = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 140)] + [(200 + i, 200 + (i + 1) % 9) for i in range(9)]
    links += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(45)] + [(500, 500), (None, 501)]
    rng.shuffle(links)
    label = {x: x for pair in links if None not in pair and pair[0] != pair[1] for x in pair}
    for _ in label:
        for a, b in links:
            if a in label and b in label:
                label[a] = label[b] = min(label[a], label[b])
    table = spark.createDataFrame(links, "a bigint, b bigint").repartition(3)
    assert dict(map(tuple, components.connected_components(table).distinct().collect())) == label
    assert components.connected_components(table.limit(0)).count() == 0


def test_near_duplicates_equal_all_pairs(spark, monkeypatch):
    rng = random.Random(3)
    texts = []
    for _ in range(25):
        base = _invented(rng, rng.randint(3, 120))
        for _ in range(rng.randint(1, 12)):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = f"new{rng.random()}"
            texts.append(" ".join(copy))
    expected = _plain_groups(texts, 4, 80)
    # The second pass cuts groups into several blocks.
    for block, pivots in ((2000, 50), (6, 2)):
        monkeypatch.setattr(near_duplicates, "BLOCK", block)
        monkeypatch.setattr(near_duplicates, "PIVOTS", pivots)
        got = near_duplicates.near_duplicate_groups(_docs(spark, texts), width=4).orderBy("doc_id").collect()
        assert [(r.n_shingles, r.component_id) for r in got] == expected
        assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_texts_under_a_repeated_id_are_judged_apart(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(20)) for x in "abc")
    rows = [(3, a), (5, a), (5, b), (6, c + " end"), (6, c), (7, c), (None, a), (None, a)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    groups = near_duplicates.near_duplicate_groups(docs).collect()
    assert sorted((r.doc_id, r.component_id) for r in groups if r.doc_id) == [(3, 3), (5, 3), (5, 5), (6, 6), (6, 6), (7, 6)]
    left = Counter(map(tuple, near_duplicates.without_near_duplicates(docs).collect()))
    assert left.pop((6, c), 0) + left.pop((6, c + " end"), 0) == 1
    assert left == {(3, a): 1, (5, b): 1, (None, a): 2}


def test_ppm_scores_equal_a_plain_trie(spark):
    rng = random.Random(5)
    texts = [" ".join(_invented(rng, rng.randint(0, 40), 30)) for _ in range(40)] + [None, "É à ÎX"]
    held = {i for i in range(len(texts)) if i % 4 == 1}
    order, counts = compression.ORDER, defaultdict(Counter)
    coded = [b"\0" * order + _lower(t).encode() + b"\0" for t in texts]
    for i, b in enumerate(coded):
        for at in range(order, len(b)) if i not in held else ():
            for k in range(order + 1):
                counts[b[at - k : at]][b[at]] += 1

    def cost(b, at):
        total, excluded = 0.0, set()
        for k in range(order, -1, -1):
            seen = {s: n for s, n in counts.get(b[at - k : at], {}).items() if s not in excluded}
            if b[at] in seen:
                return total + math.log10(seen[b[at]] / (sum(seen.values()) + len(seen)))
            if seen:
                total += math.log10(len(seen) / (sum(seen.values()) + len(seen)))
                excluded |= set(seen)
        return total - math.log10(256 - len(excluded))

    tokens = Counter(w for i, t in enumerate(texts) if i not in held for w in [*_words(t), None])
    n, v = sum(tokens.values()), len(tokens)
    for in_memory in (1_000_000, 20):
        held_keys = {"words_in_memory": in_memory, "grams_in_memory": in_memory}
        got = compression.score_texts(_docs(spark, texts), F.col("doc_id") % 4 != 1, **held_keys).orderBy("doc_id").collect()
        for r, t, b in zip(got, texts, coded, strict=True):
            words = [*_words(t), None]
            assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in tokens for w in words), n)
            assert r.base_score == pytest.approx(sum(math.log10((tokens[w] + 0.5) / (n + 0.5 * (v + 1))) for w in words))
            assert r.score == pytest.approx(sum(cost(b, at) for at in range(order, len(b))))


def test_six_bytes_of_context_decide_the_next(spark):
    texts = ["1 same8", "2 same9"] * 20 + ["1 same8", "1 same9"]
    got = compression.score_texts(_docs(spark, texts), F.col("doc_id") < 40).orderBy("doc_id").collect()
    assert got[-2].score > got[-1].score + 0.5


def test_exact_duplicates_ignore_only_ascii_case(spark):
    long_text = "Line one of many.\n" * 900
    texts = ["Abc É", "aBC É", "abc é", None, "", long_text, long_text.upper(), long_text + "x", "K", "k"]
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[_lower(t)].append(i)
    got = exact_duplicates.exact_duplicates(_docs(spark, texts)).orderBy("doc_id").collect()
    for r, t in zip(got, texts, strict=True):
        own = groups[_lower(t)]
        assert (r.keep_id, r.group_size, r.kept) == (max(own), len(own), r.doc_id == max(own))


def test_overlaps_tolerate_replaced_words(spark):
    rng = random.Random(7)
    item = [f"b{i}" for i in range(30)]
    replaced = [f"x{i}" if i % 6 == 5 else w for i, w in enumerate(item)]
    noise = _invented(rng, 50)
    texts = [" ".join([*noise, *p, *noise]) for p in (item, replaced, item[:12], item[:7], item[::-1])] + [None]
    bench = spark.createDataFrame([(0, " ".join(item).upper() + "."), (1, None), (2, "b1 b2")], "item_id int, text string")
    got = contamination.benchmark_overlaps(_docs(spark, texts), bench)
    assert {(r.doc_id, r.item_id) for r in got.collect()} == {(0, 0), (1, 0), (2, 0)}
    assert contamination.without_contamination(_docs(spark, texts), bench).count() == 3


def test_contaminated_rows_go_whatever_their_id(spark):
    passage = " ".join(f"b{i}" for i in range(12))
    docs = spark.createDataFrame([(None, passage), (None, "clean"), (1, passage), (1, "clean too"), (2, None)], "doc_id bigint, text string")
    bench = spark.createDataFrame([(0, passage)], "item_id int, text string")
    got = contamination.without_contamination(docs, bench).collect()
    assert {(r.doc_id, r.text) for r in got} == {(None, "clean"), (1, "clean too"), (2, None)} and len(got) == 3


def test_boilerplate_is_relative_to_the_site(spark):
    html = "<html><head><title>t</title></head><body><nav><ul><li>Menu</li></ul></nav><p>Own {0}</p><p>Quote</p></body></html>"
    pages = [(i, f"https://a.example/{i}", html.format(i)) for i in range(5)] + [(9, "http://b.example", html.format(9)), (10, None, None)]
    pages = spark.createDataFrame(pages, "page_id int, url string, html string")
    got = {r.page_id: (r.text, r.n_dropped) for r in boilerplate.drop_boilerplate(pages, boilerplate.html_lines(F.col("html"))).collect()}
    assert got == {i: (f"Own {i}", 2) for i in range(5)} | {9: ("Menu\nOwn 9\nQuote", 0), 10: ("", 0)}


def test_footers_that_a_large_site_rotates_are_boilerplate(spark):
    pages = [(i, "https://a.example/", f"Own {i}\nShared by two {i // 2}\nFooter {i % 50}") for i in range(200)]
    pages = spark.createDataFrame(pages, "page_id int, url string, body string")
    got = boilerplate.drop_boilerplate(pages, F.split("body", "\n")).collect()
    assert {r.page_id: r.text for r in got} == {i: f"Own {i}\nShared by two {i // 2}" for i in range(200)}


def test_budgets_are_met_to_the_token():
    rng = random.Random(1)
    for _ in range(200):
        counts = {rng.randint(1, 60): rng.randint(1, 9) for _ in range(rng.randint(1, 8))}
        total = sum(s * n for s, n in counts.items())
        budget, sums = rng.randint(0, total), {0}
        for size, n in counts.items():
            sums = {s + k * size for s in sums for k in range(n + 1)}
        taken = mixing.fill_budget(budget, counts)
        assert all(0 <= n <= counts[s] for s, n in taken.items())
        filled = sum(s * n for s, n in taken.items())
        assert filled == max(s for s in sums if s <= budget)
    long = {2_000_000: 1, 1_000_000: 2} | {2 * size: 3 for size in range(1, 3000)}
    assert sum(s * n for s, n in mixing.fill_budget(5_000_001, long).items()) == 5_000_000
    assert mixing.source_targets({"a": 100, "b": 10, None: 90}) == {"a": 168.0, "b": 20.0, None: 112.0}


def test_mix_follows_targets_and_reruns_agree(spark):
    rng = random.Random(2)
    texts = [" ".join(["w"] * rng.randint(0, 50)) for _ in range(600)]
    docs = _docs(spark, texts, source=[rng.choice(["x", "x", "x", "y", None]) for _ in texts])
    mix = mixing.mix_sources(docs, queries.word_count())
    rows = mix.collect()
    assert sorted(rows) == sorted(mixing.mix_sources(docs.repartition(7), queries.word_count()).collect())
    taken = defaultdict(int)
    for r in rows:
        assert 0 <= r.copies <= mixing.MOST_REPEATS
        taken[r.target, r.source_size] += r.copies * r["size"]
    assert all(abs(n - target) <= 1 for (target, _), n in taken.items())
    assert sum(t for t, _ in taken) == pytest.approx(1.5 * sum(s for _, s in taken))


@pytest.mark.parametrize(("cell", "spread"), [(sharding.CELL, 0.001), (100, 0.02)])
def test_shards_are_even_and_keep_equal_texts_together(spark, monkeypatch, cell, spread):
    rng = random.Random(4)
    texts = ["x" * int(min(2000, rng.paretovariate(0.8) * 20)) + str(rng.randrange(300)) for _ in range(900)] + [None] * 5
    monkeypatch.setattr(sharding, "CELL", cell)
    monkeypatch.setattr(sharding, "CELLS_AT_ONCE", 2)
    got = sharding.assign_shards(_docs(spark, texts), 6).collect()
    assert len(got) == len(texts)
    size, slots, shards = Counter(), defaultdict(list), defaultdict(set)
    for r in got:
        t = texts[r.doc_id]
        assert r["size"] == len(t or "") + 8 and r.text_crc32 == (None if t is None else zlib.crc32(t.encode()))
        size[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
        shards[t].add(r.shard)
    assert max(size.values()) - min(size.values()) <= spread * min(size.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and max(map(len, shards.values())) == 1


def test_a_group_larger_than_a_shard_is_divided(spark):
    got = sharding.assign_shards(_docs(spark, ["same text"] * 3000 + [f"t{i}" for i in range(3000)]), 8)
    sizes = [r.s for r in got.groupBy("shard").agg(F.sum("size").alias("s")).collect()]
    assert len(sizes) == 8 and max(sizes) < 1.05 * min(sizes)


def test_a_large_group_without_ids_is_divided(spark):
    docs = spark.createDataFrame([(None, "same text")] * 3000 + [(i, f"t{i}") for i in range(3000)], "doc_id bigint, text string")
    sizes = [r.s for r in sharding.assign_shards(docs, 8).groupBy("shard").agg(F.sum("size").alias("s")).collect()]
    assert len(sizes) == 8 and max(sizes) < 1.05 * min(sizes)


def test_placed_documents_keep_their_texts(spark, tmp_path):
    docs = spark.createDataFrame([(i // 2 or None, f"text {i % 50}", i) for i in range(200)], "doc_id bigint, text string, shard_no int")
    placed = sharding.place_documents(docs, 4)
    sharding.write_shards(placed, f"{tmp_path}/shards")
    stored = spark.read.parquet(f"{tmp_path}/shards")
    assert Counter(map(tuple, stored.select(*docs.columns).collect())) == Counter(map(tuple, docs.collect()))
    assert stored.groupBy("text").agg(F.count_distinct("shard").alias("n")).where("n > 1").count() == 0


def test_secrets_of_known_shape_and_random_ones(spark):
    rng = random.Random(6)
    characters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    # Made-up credentials.
    key = "".join(rng.choice(characters) for _ in range(40))
    texts = [
        'é Password = "abcdefghijkl" and secret=token:abcdefghijklmno', "AKIAABCDEFGHIJKLMN 0123456789abcdef", f"see {key} there",
        "a-perfectly-ordinary-long-identifier", "paſſword=abcdefghijklmno", None,
    ]
    got = secrets.find_secrets(_docs(spark, texts)).select("doc_id", secrets.listed("known").alias("k"), secrets.listed("spans").alias("s"))
    got = {r.doc_id: (r.k, r.s) for r in got.collect()}
    assert got[0] == ("assign:2:26",) * 2 and got[1] == ("access:0:18,hex:19:35",) * 2
    assert got[2] == ("", "random:4:44") and got[3] == got[4] == got[5] == ("", "")


def test_random_strings_beside_known_secrets(spark):
    rng = random.Random(16)
    # Made-up credentials, some of them touching each other.
    parts = ["password=", "AKIA", " ", "\n", '"', "="]
    made = ["".join(rng.choices("0123456789abcdef", k=24)), "".join(rng.choices("ABCDEFGHIJKLMNOPQ0123", k=20)), "x" * 22]
    texts = ["".join(rng.choice(parts + made) for _ in range(40)) for _ in range(50)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(50)), pa.array(texts)], ["id", "body"])
    found = next(secrets._scan([batch]))
    for text, candidates in zip(texts, found.column("candidates").to_pylist()):
        known = secrets.known_spans(text)
        tokens = [m.span() for m in re.finditer(r"[A-Za-z0-9+/_-]{20,}={0,2}", text)]
        assert [(c["start"], c["stop"]) for c in candidates] == [
            (a, b) for a, b in tokens if not any(start < b and a < stop for start, _, stop in known)
        ]


def test_toxicity_learns_from_labelled_documents(spark):
    rng = random.Random(17)
    # Made-up insult.
    texts = [" ".join(rng.choices(["lorem", "ipsum", "dolor", "amet"], k=30) + ["grumblewort"] * (i % 3 == 0)) for i in range(150)]
    docs = _docs(spark, texts)
    labels = docs.select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"))
    model = toxicity.learn_toxicity(docs, labels)
    assert all((r.score > 0.5) == (r.doc_id % 3 == 0) for r in toxicity.score_toxicity(docs, model).collect())
    assert toxicity.learn_toxicity(docs.limit(0), labels).bias == toxicity.train([], []).bias


def test_toxicity_learns_words_and_their_misspellings(spark):
    rng = random.Random(8)

    def text(word):
        words = [f"{a}{b}" for a, b in zip(rng.choices(["lor", "ips", "dol", "amet"], k=60), rng.choices(["um", "or", "is", "an"], k=60))]
        return " ".join([*words[:30], word, *words[30:]]) if word else " ".join(words)

    # Made-up insults.
    bad = ["grumblewort", "snotgobbler"]
    model = toxicity.train([text(bad[i % 2] if i % 3 == 0 else None) for i in range(300)], [i % 3 == 0 for i in range(300)])
    texts = [text(w) for w in ("grumblewort", "SNOTGOBBLER!", "grumblewurt", None, None)]
    scores = [r.score for r in toxicity.score_toxicity(_docs(spark, texts), model).orderBy("doc_id").collect()]
    assert min(scores[:3]) > 0.5 > max(scores[3:])
    assert [r.doc_id for r in toxicity.without_toxic(_docs(spark, texts), model).orderBy("doc_id").collect()] == [3, 4]


def test_languages_are_told_apart_on_held_out_texts(spark):
    rng = random.Random(9)
    parts = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "ein", "ung", "der"]}
    texts = [(" ".join("".join(rng.choices(parts[k], k=3)) for _ in range(40)), k) for k in ("aa", "bb") * 60]
    network = language.train([t for t, _ in texts[:80]], [k for _, k in texts[:80]], steps=60)
    held = texts[80:]
    got = language.identify_languages(_docs(spark, [t for t, _ in held] + ["12 34 !", None]), network).orderBy("doc_id").collect()
    assert sum(r.lang_pred == k for r, (_, k) in zip(got, held)) >= 0.95 * len(held)
    assert [(r.lang_pred, r.score) for r in got[-2:]] == [("und", 0.0)] * 2


def test_languages_of_only_short_or_only_long_texts_are_learned(spark):
    rng = random.Random(10)
    parts = {"aa": (["ka", "to", "mi", "ru"], 8), "bb": (["sch", "ein", "ung", "der"], 8000)}
    texts = [(" ".join(rng.choices(parts[k][0], k=parts[k][1])), k) for k in ("aa", "bb") * 20]
    docs = _docs(spark, [t for t, _ in texts], lang=[k for _, k in texts])
    sample = language.training_sample(docs, F.lit(True), "doc_id", "text", "lang")
    assert set(sample[1]) == {"aa", "bb"} and max(map(len, sample[0])) <= language.TRAINING_BYTES
    got = language.identify_languages(docs, language.train(*sample, steps=60)).orderBy("doc_id").collect()
    assert [r.lang_pred for r in got] == [k for _, k in texts]


def _operators(spark, docs):
    bench = spark.createDataFrame([(0, "the cat sat on the mat today")], "item_id int, text string")
    model = toxicity.train([], [])
    network = language.train(["ab " * 40, "cd " * 40], ["x", "y"], steps=2)
    return {
        "toxicity": toxicity.score_toxicity(docs, model),
        "language": language.identify_languages(docs, network),
        "mix": mixing.mix_sources(docs, queries.word_count()),
        "shards": sharding.assign_shards(docs),
        "near duplicates": near_duplicates.near_duplicate_groups(docs),
        "exact duplicates": exact_duplicates.exact_duplicates(docs),
        "secrets": secrets.find_secrets(docs),
        "language model": compression.score_texts(docs, F.col("doc_id") % 5 != 1),
        "boilerplate": boilerplate.drop_boilerplate(docs, F.split("text", "\n"), "doc_id", "source"),
    }, contamination.benchmark_overlaps(docs, bench)


def test_odd_rows_give_one_row_each(spark, odd_docs):
    results, overlaps = _operators(spark, odd_docs)
    for name, result in results.items():
        assert Counter(r.doc_id if "doc_id" in r else r.page_id for r in result.collect())[1] == 2, name
        assert result.count() == odd_docs.count(), name
    assert sorted(r.doc_id for r in overlaps.collect()) == [1, 2]


def test_every_pipeline_stage_keeps_odd_rows(spark, odd_docs, tmp_path):
    docs = odd_docs.withColumn("copies", F.lit(7))
    # Made-up labels and benchmark.
    spark.createDataFrame([(4, 0), (8, 0), (2, 1)], "doc_id bigint, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(0, "the cat sat on the mat today")], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = {name: stage(spark, docs, str(tmp_path)) for name, stage in corpus_pipeline.STAGES}
    ids = {name: Counter(r.doc_id for r in rows.select("doc_id").collect()) for name, rows in got.items()}
    assert all(got[name].columns == docs.columns for name in list(got)[:-1])
    assert ids["toxicity"][None] == 1
    assert ids["near duplicates"] == Counter([1, 1, 3, 4, 5, 6, 8, None])
    assert ids["benchmark decontamination"] == Counter([3, 4, 5, 6, 7, 8, None])
    assert ids["shards"] == Counter([1, 1, 2, 3, 4, 5, 6, 7, 8, None])
    copies = Counter()
    for r in mixing.mix_sources(docs, queries.word_count()).collect():
        copies[r.doc_id] += r.copies
    assert ids["source mix"] == copies and copies[None] > 0


def test_repeated_ids_are_mixed_row_by_row(spark):
    docs = spark.createDataFrame([(i % 2 or None, f"w{i}", "a") for i in range(400)], "doc_id bigint, text string, source string")
    taken = Counter(r.text for r in mixing.take_mix(docs, queries.word_count()).collect())
    assert sum(taken.values()) == 600 and max(taken.values()) <= mixing.MOST_REPEATS


def test_empty_tables_give_no_rows(spark, odd_docs):
    results, overlaps = _operators(spark, odd_docs.limit(0))
    assert {name: r.count() for name, r in results.items()} == dict.fromkeys(results, 0) and overlaps.count() == 0
