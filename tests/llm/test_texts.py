"""Operators on texts against brute force, the tokenizers library and held-out labels."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest

from rillflow.llm import bpe, mixing, near_duplicates, quality, sharding, token_files
from rillflow.llm.token_cache import WordCache, packed

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), bpe.TOKENIZER)
COLUMNS = "doc_id long, text string, source string, score string, ids string, copy string"


def documents(spark, texts, sources=None):
    """Rows with columns whose names clash with those the operators add."""
    return spark.createDataFrame([(i, t, (sources or ["s"] * len(texts))[i], "x", "y", "z") for i, t in enumerate(texts)],
                                 COLUMNS)


def prose(rng, words):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(words))


def jaccard(a, b):
    a, b = ({tuple(t.split()[i: i + 5]) for i in range(max(1, len(t.split()) - 4))} for t in (a, b))
    return len(a & b) / len(a | b)


def test_near_duplicate_classes_equal_brute_force(spark):
    rng = random.Random(3)
    texts = [None, "", " \n ", "", "two words", "two  words", "x" * 300_000]
    for _ in range(12):
        base = prose(rng, 150).split()
        texts.append(" ".join(base))
        for changes in (0, 1, 2, 3, 5, 8, 20):
            copy = list(base)
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append("\n".join(copy))
    label = list(range(len(texts)))
    for i, a in enumerate(texts):
        for j in range(i):
            if a and a.strip() and texts[j] and texts[j].strip() and jaccard(a, texts[j]) >= 0.8:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    found = near_duplicates.near_duplicate_groups(documents(spark, texts)).toPandas().set_index("doc_id")
    assert found["class_id"].to_dict() == dict(enumerate(label))
    assert (found["kept"] == (found["class_id"] == found.index)).all()


def test_large_group_of_near_copies_is_compared_in_blocks(spark):
    rng = random.Random(4)
    base = prose(rng, 200).split()
    texts = [" ".join(base[:k] + [f"w{k}"] + base[k + 1:]) for k in range(200)] + ["other text of more than five words"] * 300
    found = near_duplicates.near_duplicate_groups(documents(spark, texts)).toPandas().set_index("doc_id")["class_id"].sort_index()
    assert set(found[:200]) == {0} and set(found[200:]) == {200}


def test_one_row_of_each_class_stays_whatever_the_ids(spark):
    rng = random.Random(9)
    a, b, c, d = (prose(rng, 100) for _ in range(4))
    rows = [(1, a), (1, a), (None, b), (None, b), (2, c), (3, c + " more"), (3, d), (4, None), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = [tuple(r) for r in near_duplicates.drop_near_duplicates(docs).collect()]
    assert sorted(left, key=str) == sorted([(1, a), (None, b), (2, c), (3, d), (4, None), (4, None)], key=str)


def test_signatures_estimate_probability_jaccard():
    rng = np.random.default_rng(1)
    shared, own = rng.integers(1, 2**48, 300, dtype=np.uint64), rng.integers(1, 2**48, 200, dtype=np.uint64)
    sets = [np.concatenate([shared, own[:100]]), np.concatenate([shared, own[100:]])]
    hashes, owner = np.concatenate(sets), np.repeat([0, 1], 400)
    one, two = near_duplicates.prob_minhash(owner, hashes, np.ones(800), 2, 4000)
    assert abs((one == two).mean() - 0.6) < 0.03


def test_quality_separates_held_out_texts(spark):
    rng = random.Random(5)
    texts = [prose(rng, 60) if i % 2 else " ".join(w.upper() + "!!" for w in prose(rng, 60).split()) for i in range(300)]
    rows = documents(spark, texts)
    labels = rows.where("doc_id < 200").selectExpr("doc_id AS id", "doc_id % 2 AS label")
    model = quality.fit_voting_model(rows.selectExpr("doc_id AS id", "text"), labels)
    odd = documents(spark, [None, "", " ", "x", "A!! " * 100_000, "a word " * 100_000])
    scored = quality.score_texts(rows.where("doc_id >= 200"), model).toPandas()
    assert ((scored["score"] >= 0.5) == (scored["doc_id"] % 2 == 1)).all()
    assert quality.score_texts(odd, model).where("score BETWEEN 0 AND 1").count() == 6
    assert [r.score for r in quality.score_texts(odd, model).where("doc_id < 3").collect()] == [0, 0, 0]
    untrained = quality.fit_voting_model(rows.selectExpr("doc_id AS id", "text"), labels.where("false"))
    assert {r.score for r in quality.score_texts(rows, untrained).collect()} == {0}


def test_poisson_counts_have_the_asked_mean_and_variance(spark):
    from pyspark.sql import functions as F
    for rate in (0.3, 4.0, 50.0):
        count = mixing.poisson_count(F.lit(rate), F.col("id"))
        mean, variance = spark.range(20_000).select(F.avg(count), F.var_samp(count)).first()
        assert abs(mean - rate) < 4 * (rate / 20_000) ** 0.5 and abs(variance / rate - 1) < 0.06
    assert spark.range(3).select(mixing.poisson_count(F.lit(None).cast("double"), F.col("id")).alias("n")).where("n <> 0").isEmpty()


def test_mixture_follows_the_weights(spark):
    sources = ["big"] * 3000 + ["small"] * 600 + [None] * 400
    docs = documents(spark, [None] * 4000, sources)
    mixed = mixing.mix_sources(docs, {"big": 1, "small": 3}, size=8000).toPandas()
    counts = mixed["source"].value_counts()
    assert abs(counts["big"] - 2000) < 200 and abs(counts["small"] - 6000) < 350 and mixed["source"].notna().all()
    assert not mixed.duplicated(["doc_id", "copy"]).any()
    assert mixing.mix_sources(docs).where("source IS NULL").count() > 0
    assert mixing.mix_sources(docs.where("false")).count() == 0


def test_shards_are_even_and_slots_gapless(spark):
    rng = random.Random(6)
    texts = [prose(rng, rng.randint(1, 80)) for _ in range(900)] + ["hot group"] * 1500 + [None, "", "y" * 2000]
    dealt = sharding.assign_shards(documents(spark, texts), shards=4).toPandas()
    assert len(dealt) == len(texts)
    sizes = dealt.groupby("shard")["size"].sum()
    assert sizes.max() / sizes.min() < 1.05
    for _, slots in dealt.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))
    light = dealt[dealt["doc_id"] < 900]
    assert (light.groupby("text_crc32")["shard"].nunique() == 1).all()
    assert sharding.assign_shards(documents(spark, ["a"]).where("false")).count() == 0


def hard_texts():
    """Random mixes of characters that tokenizers treat in special ways; invented for the test."""
    rng = random.Random(7)
    alphabet = ["a", "b", "the", "'ll", "'s", " ", "  ", "\n", "\t", "\x1c", "é", "漢", "😀", "\u3000", "\u00a0", "1", "!", "<|endoftext|>"]
    mixed = ["".join(rng.choice(alphabet) for _ in range(rng.randrange(40))) for _ in range(1500)]
    return [None, "", " ", "x" * 20_000, "ab" * 9000, " " * 5000 + "x", *mixed]


@pytest.fixture(scope="module")
def expected_ids():
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(TOKENIZER)
    return [e.ids for e in library.encode_batch([t or "" for t in hard_texts()], add_special_tokens=False)]


def test_prefix_encoder_gives_the_ids_of_the_library(spark, expected_ids):
    texts = hard_texts()
    rows = bpe.encode_texts(documents(spark, texts), bpe.read_tokenizer(TOKENIZER), decode=True).toPandas().sort_values("doc_id")
    assert [list(x) for x in rows["ids"]] == expected_ids
    assert list(rows["decoded"]) == [t or "" for t in texts]


def test_token_files_return_what_was_written(spark, expected_ids, tmp_path):
    folder = str(tmp_path / "tokens")
    token_files.write_token_files(documents(spark, hard_texts()), folder, bpe.read_tokenizer(TOKENIZER), file_tokens=5000)
    rows = token_files.read_token_files(spark, folder).toPandas().sort_values("doc_id")
    assert [list(np.frombuffer(x, "<u4")) for x in rows["ids"]] == [[*ids, 0] for ids in expected_ids]
    assert list(rows["start"]) == list(np.cumsum(rows["n_tokens"]) - rows["n_tokens"])


def test_word_cache_gives_the_ids_of_the_library():
    from tokenizers import Tokenizer
    rng = random.Random(8)
    parts = ["a", "Word", "é", "жук", "漢字", "ª", "²", "٣", "7", "42", "'", "'s", "'ll", "’", "—", "×", ".", ",", "<|", "|>", "<|endoftext|>",
             "😀", "\u0301", " ", " ", " ", "  ", "\n", "\n", "\n\n", "\t", "\r\n", "\x0b", "\x1f", "\x7f", "\x00", "\x85", "\u00a0", "\u2009", "\u3000"]
    texts = [None, "", *("".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(20_000))]  # invented
    library = Tokenizer.from_file(TOKENIZER)
    expected = [e.ids for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    for cache in (token_files._word_cache(bpe.read_tokenizer(TOKENIZER)), bpe._encoder(bpe.read_tokenizer(TOKENIZER))[1]):
        found = [ids for at in range(0, len(texts), 5000) for ids in cache.ids(pa.array(texts[at: at + 5000])).to_pylist()]
        assert found == expected


def test_word_cache_encodes_a_word_once_while_it_has_room():
    asked = []

    def encode(words):
        asked.extend(words)
        return [packed([len(word)]) for word in words]

    cache = WordCache(encode, entries=1000)
    texts = [" ".join(f"{'abcdefghij'[i // 100]}{'klmnopqrst'[i // 10 % 10]}{'uvwxyzabcd'[i % 10]}" for i in range(at, at + 90))
             for at in range(0, 900, 90)]
    for text in texts * 3:
        cache.ids(pa.array([". " + text + "."]))
    assert len(asked) == len(set(asked)) == 901
    cache.ids(pa.array([" ".join(chr(0x4E00 + i) for i in range(5000))]))
    assert len(cache.words) <= 1000


def test_wavelet_matrix_access_rank_select():
    ids = np.random.default_rng(2).integers(0, 300, 3000).astype(np.uint32)
    packed = token_files.WaveletMatrix.from_bytes(len(ids), token_files.WaveletMatrix.build(ids).to_bytes())
    assert (packed.ids() == ids).all()
    assert all(packed.access(i) == ids[i] for i in range(0, 3000, 61))
    for token in (0, 5, 299, 700):
        places = np.flatnonzero(ids == token)
        assert all(packed.rank(token, at) == (places < at).sum() for at in (0, 1, 512, 513, 3000))
        assert [packed.select(token, n) for n in range(len(places) + 1)] == [*places, -1]
    empty = token_files.WaveletMatrix.build(np.zeros(0, np.uint32))
    assert token_files.WaveletMatrix.from_bytes(0, empty.to_bytes()).rank(3, 0) == 0
