"""Each operator against a brute-force version on small made-up rows, odd ones included."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from canopy.llm import (embedding_dedup, exact_dedup, jaccard_join, language, licenses, mixing, packing, quality,
                        surrogates, token_records)
from canopy.session import fresh_dir

ASCII = str.maketrans(exact_dedup._UPPER, exact_dedup._LOWER)
SPACED = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, node long"


def tokenizer(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    own = Tokenizer.from_file(path)
    return path, lambda text: own.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    bases = [[rng.choice(words) for _ in range(rng.choice([8, 40, 120]))] for _ in range(12)]
    texts = [None, "", "  \n", "Ä b\tc", "ä B c", "Ä B C", "Ä b\tc", "don't  <|endoftext|>  x\n\n y", "wörter " * 3000,
             "Under the MIT License, or: Apache License, Version 2.0; under the mit license", "CC BY-NC x CC-BY-NC"]
    for _ in range(250):
        own = list(rng.choice(bases))
        for _ in range(rng.randrange(4)):
            own[rng.randrange(len(own))] = rng.choice(words)
        texts.append(" ".join(own))
    made = [(i, t, "en", [None, "a", "b"][i % 3], len(t or ""), "clash", 1) for i, t in enumerate(texts)]
    return [*made, made[20], (None, None, None, None, None, None, None), (None, "w1 w2", None, "b", 5, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(row):
    return tuple((v is not None, v) for v in row)


def test_exact_copies(docs, rows, empty):
    groups = {}
    for r in rows:
        groups.setdefault((r[1] or "").translate(ASCII), []).append(r[0])
    newest = {t: max((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    want = [(r[0], newest[t], len(groups[t]), hashlib.sha256(t.encode()).hexdigest()) for r in rows for t in [(r[1] or "").translate(ASCII)]]
    got = exact_dedup.mark_copies(docs, bucket_keys=20).collect()
    assert sorted((tuple(r)[:3] + (r.text_sha256,) for r in got), key=by_id) == sorted(want, key=by_id)
    assert sum(r.kept for r in got) == len(groups)
    left = exact_dedup.drop_copies(docs)
    assert left.columns == docs.columns and left.count() == len(groups)
    assert exact_dedup.mark_copies(empty).count() == 0


def test_license_places(docs, rows, empty):
    got = {r.doc_id: r for r in licenses.scan_licenses(docs).collect() if r.doc_id is not None}
    for doc_id, text in ((r[0], r[1]) for r in rows if r[0] is not None):
        words = re.findall(licenses.WORD, (text or "").translate(ASCII))
        places = sorted((n.label, k) for n in licenses.PHRASES for k in range(len(words)) if words[k:k + len(n.words)] == n.words)
        assert (got[doc_id].n_words, sorted(map(tuple, got[doc_id].places))) == (len(words), places)
    assert got[9].base_labels == "apache-2,mit" and got[9].n_base == 3 and got[9].first_word == 0
    assert licenses.scan_licenses(empty).count() == 0


def test_surrogates_keep_identity_and_format(spark, empty):
    # All people, numbers and addresses are made up for the test.
    texts = ["Mrs. Anna Smith met Mr. Ivan Petrov. Mrs. Anna Smith: +1 (988) 555-2485, 988-555-2485", None, "", "no data 12",
             "A.b@mail.org and a.b@mail.org, not c.d@mail.org; 4111 1111 1111 1111 at 10.1.2.3"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in surrogates.replace_personal_data(df, "key").collect()}
    assert [got[k].n_replaced for k in range(5)] == [5, 0, 0, 0, 5]
    assert [got[k].text for k in (1, 2, 3)] == texts[1:4]
    names = re.findall(r"Mrs\. (\w+ \w+)", got[0].text)
    assert len(set(names)) == 1 and names[0] != "Anna Smith" and names[0].split()[0] in surrogates.GIVEN["f"].split()
    phones = [re.sub(r"\D", "", p)[-10:] for p in re.findall(r"[+\d(][\d() -]{9,}\d", got[0].text)]
    assert len(phones) == 2 and len(set(phones)) == 1 and phones[0] != "9885552485"
    mails = [m.lower() for m in re.findall(r"\S+@[\w.]+", got[4].text)]
    assert mails[0] == mails[1] != mails[2] and len({m.split("@")[1] for m in mails}) == 1
    card = [int(d) for d in re.sub(" ", "", re.search(r"(?:\d{4} ){3}\d{4}", got[4].text)[0])]
    assert sum(d if k % 2 else sum(divmod(2 * d, 10)) for k, d in enumerate(card)) % 10 == 0
    assert surrogates.replace_personal_data(empty, "key").count() == 0


def test_surrogates_of_hard_cases(spark):
    # All people, numbers and secrets are made up for the test.
    texts = ["password: ________ and token=----------", "Mrs. Anna Smith arrived. Anna Smith left, Anna Smithson stayed.",
             "+44 20 7946 0958, +15550177713, +49 30 1234567", "at 1720000000001 ms, not card 4111 1111 1111 1112",
             "Password: hunter2222"] + [f"{c}@x.org" for c in "abcdefghijklmnopqrstuvwxyz0123456789"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in surrogates.replace_personal_data(df, "key").collect()}
    assert [got[k].text for k in (0, 3)] == [texts[0], texts[3]] and got[0].n_replaced == got[3].n_replaced == 0
    names = re.findall(r"(?:Mrs\. |\. )(\w+ \w+)", got[1].text)
    assert names[0] == names[1] != "Anna Smith" and "Anna Smithson stayed" in got[1].text
    assert got[2].n_replaced == 3 and re.fullmatch(r"\+44 \d\d \d{4} \d{4}, \+1\d{10}, \+\d\d \d\d \d{7}", got[2].text)
    assert not {"7946 0958", "5550177713", "1234567"} & set(got[2].text.split(", ")) and "7946 0958" not in got[2].text
    assert "hunter2222" not in got[4].text
    mails = [got[k].text for k in range(5, len(texts))]
    assert len(set(mails)) == len(mails)


def test_nothing_to_learn_from_and_texts_without_words(spark):
    df = spark.createDataFrame([(1, "words", None, "a"), (2, None, None, "a"), (3, "12", None, None)],
                               "doc_id long, text string, lang string, source string")
    model = language.fit_languages(df, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert {tuple(r) for r in language.identify_languages(df, model).collect()} == {(k, "und", 0.0) for k in (1, 2, 3)}
    assert [r.doc_id for r in language.drop_undetermined(df, model).collect()] == [1]
    assert {r.doc_id for r in mixing.mixed_documents(df, F.lit(1)).collect()} == {1, 3}


def test_text_features_do_not_depend_on_neighbours():
    import pyarrow as pa

    texts = ["ab", "", "a longer text", "xyz", None]
    together = quality.text_features(pa.array(texts))
    assert all((together[k] == quality.text_features(pa.array([t], pa.string()))[0]).all() for k, t in enumerate(texts))
    assert not together[[0, 1, 4]].any()


def test_packing(docs, rows, empty):
    path, encode = tokenizer("byte_bpe_50k.json")
    got = packing.pack_documents(docs, path, 512, 0).collect()
    pieces, sequences = {}, {}
    for r in got:
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for doc_id, text in ((r[0], r[1]) for r in rows[:40] if r[0] not in (None, 20)):
        own = sorted(pieces[doc_id], key=lambda r: r.piece)
        assert np.frombuffer(b"".join(r.content for r in own), "<u4").tolist() == [*encode(text), 0]
        assert all(r.length == 512 for r in own[1:])
    for own in sequences.values():
        ends = np.cumsum([n for _, n in sorted(own)])
        assert [o for o, _ in sorted(own)] == [0, *ends[:-1]] and ends[-1] <= 512
    assert len(sequences) <= sum(r.length for r in got) / 512 * 1.03 + 1
    assert packing.pack_documents(empty, path).count() == 0


def test_pipeline_ends_in_sequences_of_ids(spark):
    _, encode = tokenizer("byte_bpe_50k.json")
    texts = ["one two", "three", "one two", "word " * 3000]
    df = spark.createDataFrame([(len(t), t) for t in texts], "doc_id long, text string")
    sequences = {}
    for r in corpus_pipeline.pack_sequences(spark, df, "").orderBy("offset").collect():
        sequences.setdefault(r.sequence_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
    assert max(map(len, sequences.values())) <= 2048
    assert sorted(i for own in sequences.values() for i in own) == sorted(i for t in texts for i in [*encode(t), 0])


def test_token_records_round_trip(spark, docs, rows, empty):
    path, encode = tokenizer("word_bpe_49k.json")
    folder = fresh_dir(spark, "records")
    token_records.write_token_records(docs, folder, path, 2)
    got = sorted(token_records.read_token_records(spark, folder).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted((r[0] for r in rows), key=lambda i: (i is not None, i))
    texts = {r[0]: r[1] for r in rows}
    at = 0
    for r in got:
        assert r.start == at and len(r.ids) == 4 * r.n_tokens
        if r.doc_id is not None:
            assert np.frombuffer(r.ids, "<u4").tolist() == [*encode(texts[r.doc_id]), 2]
        at += r.n_tokens
    chosen = token_records.read_chosen_records(spark, folder, spark.range(5, 7).toDF("doc_id")).collect()
    assert {token_records.document(r.payload)[0] for r in chosen} == {5, 6}
    damaged = token_records.frame(1, np.arange(5, dtype=np.uint32)) + b"\n"
    with pytest.raises(ValueError, match="damaged"):
        list(token_records.frames(memoryview(damaged[:20] + b"x" + damaged[21:])))
    folder = fresh_dir(spark, "records")
    token_records.write_token_records(empty, folder, path, 2)
    assert token_records.read_token_records(spark, folder).count() == 0


def test_similar_documents(docs, rows, empty):
    sets, root = {}, {}
    for doc_id, text in ((r[0], r[1]) for r in rows if r[0] is not None):
        words = SPACED.findall((text or "").translate(ASCII))
        sets[doc_id] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
        root[doc_id] = doc_id

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    got = {(r.doc_id, r.n_shingles, r.component_id) for r in jaccard_join.join_similar(docs).collect() if r.doc_id is not None}
    assert got == {(i, len(s), find(i)) for i, s in sets.items()}
    left = jaccard_join.keep_one_of_similar(docs)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.select("doc_id").collect()} - {None} == {find(i) for i in sets}
    assert jaccard_join.join_similar(empty).count() == 0


def test_similar_vectors(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(20, 16))
    made = [(i, [float(v) for v in base[i % 20] + rng.normal(size=16) * 0.12], i % 2) for i in range(300)]
    odd = [None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16, [float("inf")] * 16]
    vectors = [*made, (300, made[0][1], 0), (301, made[0][1], None), *((302 + k, v, 0) for k, v in enumerate(odd))]
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<float>, label int")
    x = np.array([v for _, v, _ in vectors[:301]], np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    labels = np.array([c for _, _, c in vectors[:301]])
    near = (x @ x.T >= 0.93) & (labels[:, None] == labels)
    got = {r.vec_id: r for r in embedding_dedup.link_vectors(df).collect()}
    found = np.array([got[i].n_links for i in range(301)])
    assert len(got) == len(vectors) and (found <= near.sum(1) - 1).all() and found.sum() >= 0.95 * (near.sum() - 301)
    assert all(got[i].n_links == 0 and got[i].component_id == i and got[i].kept for i in range(301, len(vectors)))
    assert embedding_dedup.link_vectors(df.limit(0)).count() == 0


def test_no_group_of_similar_vectors_is_compared_at_once(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK_VECTORS", 50)
    groups, cut = [], embedding_dedup.compared_blocks
    monkeypatch.setattr(embedding_dedup, "compared_blocks", lambda placed: groups.append(cut(placed)) or groups[-1])
    x = np.random.default_rng(6).normal(size=(400, 8)) * 0.01 + 1
    df = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(x)], "vec_id long, embedding array<double>, label int")
    got = embedding_dedup.link_vectors(df, recall=1.0).collect()
    assert {r.component_id for r in got} == {0} and {r.n_links for r in got} == {399}
    sizes = groups[0].groupBy("label", "cell", "block", "asking").agg(F.count_if("asks").alias("a"), F.count_if(~F.col("asks")).alias("b"))
    assert sizes.agg(F.max(F.greatest("a", "b"))).first()[0] < 100


def test_memory_of_dense_links():
    x = np.random.default_rng(7).normal(size=(3000, 4)) * 0.01 + 1
    rows = pd.DataFrame({"node": [*range(3000)] * 2, "copies": 1, "home": 0, "vector": [*x, *x], "visits": [[0]] * 6000,
                         "asks": np.arange(6000) < 3000})
    tracemalloc.start()
    links = embedding_dedup._compare(rows, 0.93)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert set(links["root"]) == {0} and links["links"].sum() == 3000 * 2999 and most < 250e6


def test_memory_of_large_grids():
    rng = np.random.default_rng(7)
    x = rng.normal(size=(1000, 4))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    tracemalloc.start()
    embedding_dedup.cells_for_recall(x, (rng.normal(size=(250, 2)), rng.normal(size=(250, 2))), 0.93, 0.99)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 50e6


def test_rank_of_home_cells():
    rng = np.random.default_rng(8)
    x = rng.normal(size=(200, 6))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    books = rng.normal(size=(7, 3)), rng.normal(size=(5, 3))
    cells = embedding_dedup.cells_for_recall(x, books, 0.9, 1.0)
    aside = np.random.default_rng(5).normal(size=x.shape)
    aside -= (aside * x).sum(1, keepdims=True) * x
    partners = 0.9 * x + np.sqrt(1 - 0.81) * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    home = embedding_dedup.visit_order(partners, books, 1)
    met = lambda n: (embedding_dedup.visit_order(x, books, n) == home).any(1).all()
    assert met(cells) and (cells == 1 or not met(cells - 1))


def test_languages(spark, empty):
    # Made-up sentences of two languages.
    words = {"en": "the and with that from this have were which there", "de": "der und mit dass von dies haben waren welche dort"}
    rng = random.Random(1)
    made = [(i, " ".join(rng.choices(words[lang].split(), k=12)), lang) for i, lang in enumerate(["en", "de"] * 60)]
    df = spark.createDataFrame([*made, (200, None, None), (201, " 12 !? ", "en"), (202, "ß", None), (203, "", "de")],
                               "doc_id long, text string, lang string")
    model = language.fit_languages(df.where("doc_id % 2 < 2 AND doc_id < 80"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    got = {r.doc_id: r for r in language.identify_languages(df, model).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in made[80:])
    assert [got[i].lang_pred == language.UNDETERMINED for i in (200, 201, 202, 203)] == [True, True, False, True]
    assert all(0 <= r.score <= 1 for r in got.values())
    assert language.drop_undetermined(df, model).count() == 121 and language.identify_languages(empty, model).count() == 0


def test_word_probability_sums_all_segmentations():
    chance = {"a": 0.2, "b": 0.1, "c": 0.3, "ab": 0.15, "bc": 0.05, "cab": 0.1, "abcabcabcabc": 0.1}
    data = np.frombuffer("".join(chance).encode(), np.uint8)
    ends = np.cumsum([len(p) for p in chance])
    hashes = language.span_hashes(data, ends - [len(p) for p in chance], ends)
    order = np.argsort(hashes)
    model = language.LanguageModel(["x"], hashes[order], 12, np.array(list(chance.values()))[order][:, None])

    def every_way(word):
        return sum(p * every_way(word[len(piece):]) for piece, p in chance.items() if word.startswith(piece)) if word else 1

    words = ["abc", "a", "cabab", "abcabcabcabcab", "bcbc"]
    ends = np.cumsum([len(w) for w in words])
    scores = model.word_scores(np.frombuffer("".join(words).encode(), np.uint8), ends - [len(w) for w in words], ends)
    assert np.allclose(np.exp(scores[:, 0]), [every_way(w) for w in words])


def test_long_runs_of_letters_are_cut_between_characters():
    text = "\u8bed\u8a00" * 40 + " ab " + "\u0436" * 33
    data = np.frombuffer(text.encode(), np.uint8)
    starts, ends, bounds = language._letter_runs(data, np.array([0, len(data)]))
    parts = [bytes(data[a:b]).decode() for a, b in zip(starts, ends)]
    assert "".join(parts) == text.replace(" ", "") and "ab" in parts and list(bounds) == [0, len(parts)]


def test_tiny_source_meets_its_target(spark):
    # Made-up sources: one of 200 words beside one of 4 million.
    df = spark.range(2_010).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 10, "a").otherwise("b").alias("source"),
                                   F.repeat(F.lit("w "), F.when(F.col("id") < 10, 20).otherwise(2_000)).alias("text"))
    got = mixing.mix_sources(df, F.lit(1)).groupBy("source", "target").agg(F.sum("taken").alias("taken")).collect()
    assert {r.source: r.target for r in got}["a"] == 600 and all(abs(r.taken - r.target) <= 0.03 * r.target for r in got)


def test_mixing(docs, rows, empty):
    weight = F.get(F.array(F.lit(5), F.lit(2), F.lit(1)), (F.col("rank") % 3).cast("int"))
    got = mixing.mix_sources(docs, weight).collect()
    assert len(got) == len(rows)
    total = sum(len(SPACED.findall(r[1] or "")) for r in rows)
    targets = {r.source: r.target for r in got}
    assert abs(sum(targets.values()) - total) < 1e-6 * total
    for source, target in targets.items():
        own = [r for r in got if r.source == source]
        assert target <= 3 * own[0].source_size + 1e-6 and abs(sum(r.taken for r in own) - target) <= 0.02 * target + 3
    assert all(0 <= r.taken <= 3 * r.size for r in got)
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, mixing.mix_sources(docs, weight).collect()), key=str)
    assert mixing.mixed_documents(docs, weight).columns == docs.columns and mixing.mix_sources(empty, weight).count() == 0


def test_quality_on_held_out_documents(spark, empty):
    # Made-up texts: plain words are good, shouted ones with signs are not.
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abdeilnorst", k=6))
    made = [(i, " ".join(word() if i % 3 else word().upper() + "!!$" for _ in range(30)), "s", "en", 9, int(i % 3 > 0)) for i in range(600)]
    df = spark.createDataFrame([*made, (600, None, None, None, None, None)], "doc_id long, text string, source string, lang string, n_chars long, truth int")
    labels = df.where("doc_id < 300").select("doc_id", F.col("truth").alias("quality"))
    model = quality.fit_quality(df, labels)
    got = {r.doc_id: r for r in quality.score_quality(df, model).collect()}
    assert np.mean([got[i].kept == bool(t) for i, *_, t in made[300:]]) > 0.97 and got[600].score == 0
    assert quality.score_quality(empty, model).count() == 0


def test_quality_exchanges_no_texts(spark, monkeypatch):
    plans, score = [], quality.score_quality

    def seen(docs, *args, **kwargs):
        plans.append(docs._jdf.queryExecution().optimizedPlan().toString())
        return score(docs, *args, **kwargs)

    monkeypatch.setattr(quality, "score_quality", seen)
    # Made-up texts.
    docs = spark.range(60).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), F.col("id") % 7).alias("text"), F.col("id").alias("n_chars"))
    quality.fit_quality(docs, docs.where("doc_id < 30").select("doc_id", (F.col("doc_id") % 2).alias("quality")), ("n_chars",), rounds=1)
    assert len(plans) == 1 and "Join" not in plans[0]
