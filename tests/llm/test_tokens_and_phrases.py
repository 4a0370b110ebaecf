"""Token counts, tokenizer alignment and phrases against plain versions and the tokenizers' own libraries."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cityreport.llm import alignment, bytepairs, phrases, quotients, tokencounts

PATH_A, PATH_B = bytepairs.default_path(), bytepairs.default_path("piece_bpe_32k.model")
# Made-up texts: contractions, special strings, characters that are newer than one of the libraries, white space.
PARTS = ["a", "The", " ", "'s", "\n", "<|endoftext|>", "</s>", "12", "é", "漢字", "\U0003fc3b", "'", "!", "  ", "👍", "​", "\xa0", "▁", "ordinarily"]


def _texts(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(PARTS, k=rng.randint(0, 12))) for _ in range(count)]


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(PATH_A)
    yield tokenizer
    tokenizer.encode_special_tokens = False


@pytest.mark.parametrize("plain", [False, True])
def test_pre_tokens_join_to_the_text_and_encode_like_it(library, plain):
    pairs = bytepairs.byte_pairs(PATH_A, plain)
    library.encode_special_tokens = plain
    for text in _texts(3000, 1):
        split = pairs.split(text)
        assert "".join(split) == text
        assert [i for ids in pairs.encoded(split) for i in ids] == library.encode(text, add_special_tokens=False).ids
    library.encode_special_tokens = False


@pytest.mark.parametrize("table_rows", [500_000, 3])
def test_token_counts_equal_the_librarys(spark, odd_documents, no_documents, library, table_rows):
    more = spark.createDataFrame([(n, text, "a", n) for n, text in enumerate(_texts(300, 2))], odd_documents.schema)
    rows = odd_documents.unionByName(more).withColumn("row", F.lit("own"))
    found = tokencounts.with_token_counts(rows, table_rows=table_rows)
    assert found.columns == ["doc_id", "source", "unit", "row", "n_bytes", "n_tokens"]
    count = lambda text: len(library.encode(text or "", add_special_tokens=False).ids)
    want = Counter((r["doc_id"], r["source"], r["unit"], "own", len((r["text"] or "").encode()), count(r["text"])) for r in rows.collect())
    assert Counter(map(tuple, found.collect())) == want
    assert tokencounts.with_token_counts(no_documents).count() == 0


@pytest.mark.parametrize("width", [6, 33, 64])
def test_filters_count_like_a_counter_and_give_keys_back(width):
    rng = np.random.default_rng(3)
    filters, want = [], Counter()
    for _ in range(4):
        low = rng.integers(0, 1 << min(width, 9), 5000, dtype=np.uint64) << np.uint64(max(0, width - 9))
        high = rng.integers(0, 3, 5000).astype(np.uint32) if width == 64 else np.zeros(5000, np.uint32)
        want.update(zip(low.tolist(), high.tolist(), strict=True))
        filters.append(quotients.Filter.of(low, high, width, 6))
    parts = defaultdict(list)
    for one in filters:
        for shard, part in one.shards(2):
            parts[shard].append(part)
    found = Counter()
    for shard, some in parts.items():
        merged = quotients.Filter.merged(shard, 2, some, width, 6)
        keys = list(zip(*(x.tolist() for x in merged.keys()), strict=True))
        assert len(set(keys)) == len(keys)
        found.update(dict(zip(keys, merged.counts.tolist(), strict=True)))
    assert found == want


@pytest.mark.parametrize("bits", [5, 21, 22, 31])
def test_packed_ids_of_any_width_are_read_back(bits):
    rng = np.random.default_rng(bits)
    words = rng.integers((1 << bits) - 5, 1 << bits, 400)
    words[rng.integers(0, 400, 40)] = 0
    words = np.concatenate(([0], words, [0]))
    width = min(64, 3 * bits)
    low, high = phrases._packed(words, bits)
    parts = [{"shard": 0, **part} for _, part in quotients.Filter.of(low, high, width, min(8, width)).shards(0)]
    found = phrases._merge_shards(bits, 0, 1)(pd.DataFrame(parts))
    want = Counter()
    for a, b, c in zip(words, words[1:], words[2:], strict=False):
        if b and c:
            want[0, b, c] += 1
            if a:
                want[a, b, c] += 1
    assert {(r.w1, r.w2, r.w3): r.a for r in found.itertuples()} == want


def _plain_phrases(rows, least, top, covered):
    uses, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^\x20\x09]+", piece)
            n[lang] += len(words)
            for k in (1, 2, 3):
                uses[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, count in uses.items():
        known = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        found = []
        for p, a in known.items():
            if any(100 * b >= covered * a for q, b in known.items() if len(q) > len(p) and p in (q[:2], q[1:])):
                continue
            score, k = min((10**6 * a * a // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, n[lang], -score))
    return sorted(out)


def test_phrases_equal_a_plain_count(spark, odd_documents, no_documents):
    rng = random.Random(5)
    words = ["red", "Red", "ice", "cream", "van", "é", "ß", "x.", "new,", "york", "a\tb", "end\n"]
    rows = [(rng.choice(["en", "de", None, "und"]), " ".join(rng.choices(words, range(12, 0, -1), k=rng.randint(0, 30))), 1) for _ in range(400)]
    rows += [("en", None, 2), ("en", "", 2), *[("fr", "tie one. tie two", 3)] * 12]
    table = spark.createDataFrame(rows, "lang string, text string, rank int")
    for least, top, covered in ((10, 2000, 50), (3, 7, 80)):
        found = phrases.phrases(table, least=least, top=top, covered=covered)
        assert sorted(map(tuple, found.collect())) == _plain_phrases([r[:2] for r in rows], least, top, covered)
    assert phrases.phrases(odd_documents, lang="source").count() > 0
    assert phrases.phrases(no_documents, lang="source").count() == 0


def test_the_score_is_exact_beyond_64_bits(spark):
    big = [(10**12 - 1, 10**12 + 7, 10**12 + 9), (7, 7, 7), (10**14, 10**14, 10**14 + 1)]
    found = spark.createDataFrame(big, "a long, l long, r long").select(phrases._score(F.col("a"), F.col("l"), F.col("r")).alias("s"))
    assert [r["s"] for r in found.collect()] == [10**6 * a * a // (left * right) for a, left, right in big]


def test_lockstep_finds_all_common_ends(monkeypatch):
    monkeypatch.setattr(alignment, "STRETCH", 16)
    rng = np.random.default_rng(1)
    for _ in range(200):
        a, b = (np.unique(rng.integers(1, 300, rng.integers(0, 80))) for _ in range(2))
        met_a, met_b = alignment.lockstep(a, b)
        assert a[met_a].tolist() == b[met_b].tolist() == np.intersect1d(a, b).tolist()


def test_alignment_equals_a_plain_version(spark, odd_documents, no_documents, library):
    rows = [(n, text) for n, text in enumerate([None, *_texts(400, 7), "long " * 3000])]
    model = sentencepiece.SentencePieceProcessor(model_file=PATH_B)
    table_a, library.encode_special_tokens = bytepairs.byte_pairs(PATH_A, True).bytes_of, True

    def bytes_b(i):
        piece = model.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()

    want, counts = {}, Counter()
    for n, text in rows:
        want[n] = [0, 0, "", []]
        if not text:
            continue
        a, b = library.encode(" " + text, add_special_tokens=False).ids, model.encode(text)
        ends_a = np.cumsum([len(table_a[i]) for i in a]).tolist()
        ends_b = np.cumsum([len(bytes_b(i)) for i in b]).tolist()
        if b"".join(map(bytes_b, b)) != (" " + text).encode():
            continue
        groups, links, from_a, from_b = [], [], 0, 0
        for end in sorted({*ends_a} & {*ends_b}):
            to_a, to_b = ends_a.index(end) + 1, ends_b.index(end) + 1
            groups.append(",".join(map(str, a[from_a:to_a])) + "|" + ",".join(map(str, b[from_b:to_b])))
            links.append((a[to_a - 1], b[to_b - 1]))
            from_a, from_b = to_a, to_b
        want[n] = [len(a), len(b), ";".join(groups), links]
        counts.update(links)
    library.encode_special_tokens = False
    best = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}

    aligned = alignment.with_alignment(spark.createDataFrame(rows, "doc_id long, text string"), PATH_A, PATH_B)
    for table_rows in (500_000, 5):
        found = {r["doc_id"]: r for r in alignment.with_link_counts(aligned, table_rows).collect()}
        assert len(found) == len(rows)
        for n, (n_a, n_b, groups, links) in want.items():
            r = found[n]
            assert (r["n_a"], r["n_b"], r["groups"], r["n_groups"], r["n_links"]) == (n_a, n_b, groups, len(links), len(links))
            assert (r["count_sum"], r["n_best"]) == (sum(counts[x] for x in links), sum(counts[x] == best[x[1]] for x in links))
    assert alignment.with_alignment(odd_documents, PATH_A, PATH_B).count() == 10
    assert alignment.with_link_counts(alignment.with_alignment(no_documents, PATH_A, PATH_B)).count() == 0


def test_aligning_a_large_batch_takes_little_memory():
    # Made-up words, most of them of several tokens.
    rng = random.Random(5)
    words = ["".join(rng.choices("aeionrst", k=9)) for _ in range(20_000)]
    texts = [" ".join(rng.choices(words, k=1000)) for _ in range(400)]
    batch = pa.RecordBatch.from_pydict({"doc_id": range(400), "text": texts})
    align = alignment._align_batches(PATH_A, PATH_B, ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs"])
    list(align(iter([batch.slice(0, 1)])))  # loads the vocabularies
    tracemalloc.start()
    try:
        rows = sum(out.num_rows for out in align(iter([batch])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert rows == 400
    assert peak < 100e6, f"{peak / 1e6:.0f} MB for {sum(map(len, texts)) / 1e6:.0f} MB of text"
