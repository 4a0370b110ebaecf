"""Each text operator against a plain version of its rule, an exact round trip or held-out accuracy, and on odd rows."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cityreport.llm import chat, duplicates, layouts, mixing, neighbours, ngrams, pieces, quality, queries, secrets
from cityreport.llm.dom import features, read_page
from cityreport.llm.extraction import _labelled, article_texts, chosen_nodes, train_extractor
from cityreport.llm.graph import components
from cityreport.llm.neighbours import hilbert_keys, nearest
from cityreport.llm.sharding import interleave, write_shards
from cityreport.llm.storage import Tables, stored
from cityreport.llm.toxicity import train_toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_shards_hold_equal_rows_and_mixtures(spark, odd_documents, no_documents, tmp_path):
    rows = spark.range(1003).select("id", F.when(F.col("id") % 3 > 0, F.lit("hot")).when(F.col("id") % 2 == 0, F.lit("b")).alias("source"))
    placed = interleave(rows, shards=8)
    found = placed.collect()
    assert sorted(r["id"] for r in found) == list(range(1003))
    per_shard = Counter(r["shard"] for r in found)
    assert max(per_shard.values()) - min(per_shard.values()) <= 1
    for source in ("hot", "b", None):
        counts = [sum(r["shard"] == k and r["source"] == source for r in found) for k in range(8)]
        assert max(counts) - min(counts) <= 2
    for k in per_shard:
        assert sorted(r["slot"] for r in found if r["shard"] == k) == list(range(per_shard[k]))
    write_shards(placed, str(tmp_path / "out"))
    assert spark.read.parquet(str(tmp_path / "out")).count() == 1003
    assert interleave(odd_documents).count() == 10
    assert interleave(no_documents).count() == 0


def test_tokens_equal_those_of_the_library(spark, odd_documents, no_documents):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    vocabulary = pieces.load_vocabulary()
    encoder = pieces.Encoder(vocabulary)
    rng = random.Random(4)
    texts = ["", " ", "  a  b ", "\n a\n\nb \n", "日本語 🙂", "</s><s>", "a" * 500, "<0x41>"]
    texts += ["".join(rng.choice("abcdethn isor\n.,AT 019éü") for _ in range(rng.randint(1, 200))) for _ in range(300)]
    found = list(encoder.encode(texts))
    assert [ids.tolist() for ids in found] == model.encode(texts)
    assert [encoder.decode(ids.tolist()) for ids in found] == texts
    rows = pieces.with_tokens(odd_documents, vocabulary)
    assert rows.where("exact").count() == 10
    assert rows.where("doc_id in (4, 5) and size(tokens) = 0").count() == 2
    assert rows.select(pieces.decoded("tokens", vocabulary).alias("t")).where("t = 'two words'").count() == 3
    assert pieces.with_tokens(no_documents, vocabulary).count() == 0


@pytest.mark.parametrize("letters", ["x", "abcdethn isor", "ab中文字漢🙂é\x01=-", "ACGT0123456789+/"])
def test_long_texts_without_spaces_have_the_librarys_tokens(letters):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rng = random.Random(6)
    long = ["".join(rng.choices(letters.replace(" ", ""), k=n)) for n in (999, 1_000, 1_001, 20_000)]
    texts = [long[3], f"some words {long[2]} and more {long[1]}\n{long[0]}", "short"]
    encoder = pieces.Encoder(pieces.load_vocabulary())
    assert [ids.tolist() for ids in encoder.encode(texts)] == model.encode(texts)


def test_extraction_finds_articles_in_new_layouts():
    trees = train_extractor(300)
    rng = np.random.default_rng(77)
    right = total = 0
    for _ in range(100):
        page, holds = _labelled(layouts.training_page(rng))
        taken = chosen_nodes(page, trees.log_odds(features(page)))
        assert all(taken[page.parents[i]] for i in range(1, len(taken)) if taken[i])
        right += sum(a == b for a, b, text in zip(taken, holds, page.texts, strict=True) if text)
        total += sum(map(bool, page.texts))
    assert right / total > 0.97
    body = "It was a long day, and the road went on. " * 5
    html = f"<body><nav><a href=x>Home</a></nav><script>var a='<p>';</script><article><h1>A &amp; B</h1><p>{body}<br>end<p>{body}</article><footer>(c)</footer>"
    assert article_texts([html, None, "", "<p"], trees) == [f"A & B\n\n{body}end\n\n{body.strip()}", "", "", ""]


@pytest.mark.parametrize(("html", "texts"), [
    ("<html><head><title>x</title><body><article><p>one</article>", ["one"]),
    ("<head><title>x</title><meta name=a><p>one", ["one"]),
    ("<head><title>x</title>one", ["one"]),
    ("<head><noscript><img src=x></noscript><title>x</title></head><p>one", ["one"]),
    ("<div><button>Share</div><p>one", ["one"]),
    ("<button>a<button>b</button><p>one", ["one"]),
    ("<div><select><option>a<option>b</div><p>one", ["one"]),
    ("<div><object><param name=a>old</div><p>one", ["one"]),
    ("<p>one <span><svg><path d=x></span>two</p>", ["one two"]),
    ("<div><svg><path d=x><p>one</div>", ["one"]),
    ("<svg><foreignObject><p>drawn</p></foreignObject></svg><p>one", ["one"]),
    ("<ul><li>one<button>Share<li>two</ul>", ["one", "two"]),
    ("<div><button><div>Share</div> it</button> one</div>", ["one"]),
    ("<ul><li><template><li>x</li></template>one</ul>", ["one"]),
])
def test_hidden_elements_end_without_their_end_tags(html, texts):
    assert [t for t in read_page(html).texts if t] == texts


def _plain_groups(rows: list[tuple[int, str | None]], percent: int = 85) -> dict[int, tuple[int, int]]:
    """Every pair of shingle sets compared."""
    sets = {}
    for doc_id, text in rows:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_near_duplicates_equal_a_comparison_of_all_pairs(spark, odd_documents, no_documents, monkeypatch):
    monkeypatch.setattr(duplicates, "BLOCK", 20)  # so that families span blocks
    rng = random.Random(9)
    rows = []
    for base in range(12):
        words = [rng.choice("abcdefghij") * rng.randint(1, 6) for _ in range(rng.choice([3, 7, 30, 200]))]
        for _ in range(25 if base < 3 else 4):
            copy = [w if rng.random() > 0.01 * rng.randint(0, 3) else "new" for w in words]
            rows.append((len(rows), " ".join(copy)))
    found = duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == _plain_groups(rows)
    odd = duplicates.near_duplicates(odd_documents).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in odd) == [(0, 0), (1, 1), (2, 1), (3, 1), (4, 4), (5, 5), (6, 6), (7, 6), (7, 6), (8, 8)]
    assert duplicates.near_duplicates(no_documents).count() == 0


def test_copies_of_common_texts_and_ids_with_several_texts(spark, monkeypatch):
    monkeypatch.setattr(duplicates, "COMMON_SETS", 2)
    # Made-up texts: many copies of two, few of two others, and ids that tie different texts together.
    texts = [" ".join(f"{name}{i}" for i in range(30)) for name in "abcd"]
    rows = [(i, texts[i % 2]) for i in range(10, 210)] + [(i, texts[2 + i % 2]) for i in range(300, 306)]
    rows += [(900, texts[1]), (900, texts[3]), (301, None), (5, None), (None, texts[0])]
    found = duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == len(rows)
    component = {0: 10, 1: 11, 2: 300, 3: 11}
    for row in found:
        texts_of = [texts.index(t) for i, t in rows if i == row["doc_id"] and t]
        assert row["component_id"] == (component[texts_of[0]] if texts_of and row["doc_id"] else row["doc_id"])


def test_near_duplicates_from_a_lower_limit_on(spark):
    rows = []
    for base in range(60):
        words = [f"w{base}x{i}" for i in range(100)]
        rows += [(3 * base + n, " ".join(words[: 100 - new] + [f"new{base}x{n}x{i}" for i in range(new)])) for n, new in enumerate((0, 9, 10))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in duplicates.near_duplicates(docs, percent=80).collect()}
    assert found == _plain_groups(rows, 80) != _plain_groups(rows)
    kept = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    assert {r["doc_id"] for r in kept} == {group for _, group in found.values()}


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 100 + i) for i in range(1, 50)] + [(7, 7)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 61)} | {100 + i: 100 for i in range(1, 50)}


def test_quality_counts(spark):
    text = "a b c\na b c\n\n # a|b\nd"
    words = WORD.findall(text)
    windows = defaultdict(list)
    for i in range(len(words) - 2):
        windows[tuple(words[i : i + 3])].append(i)
    repeated = {i + k for at in windows.values() if len(at) > 1 for i in at for k in range(3)}
    expected = [len(words), sum(map(len, words)), 2, 1, len(repeated)]
    assert quality._counts([text, "", text]).tolist() == [expected, [0] * 5, expected]


@pytest.mark.parametrize("label", ["toxic", "quality"])
def test_classifiers_on_held_out_rows(spark, odd_documents, no_documents, label):
    folder = os.environ["TEST_DATA_DIR"] + "/sf0.1"
    documents, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    train = train_toxicity if label == "toxic" else quality.train_quality
    model = train(documents, labels.where("doc_id % 5 <> 0"))
    held = labels.where("doc_id % 5 = 0").join(documents, "doc_id").select(label, ngrams.score_column(model, "text").alias("score")).toPandas()
    assert ((held["score"] >= 0.5) == (held[label] == 1)).mean() > 0.96
    assert odd_documents.select(ngrams.score_column(model, "text").alias("s")).where("s between 0 and 1").count() == 10
    assert train(no_documents, labels).scores(["x", None]).tolist() == [0.5, 0.5]


def test_training_takes_one_row_of_a_very_common_id(spark):
    documents = spark.range(50_000).selectExpr("if(id < 49990, 1, id) as doc_id", "concat('text ', id) as text")
    labels = spark.createDataFrame([(1, 1), (1, 0), (49_991, 1), (49_992, None), (7, 0), (None, 1)], "doc_id long, toxic int")
    sample = ngrams.labelled_sample(documents, labels, "toxic", "doc_id", "text", 10, 7)
    assert sorted((r["id"], r["label"]) for r in sample.collect()) == [(1, 0), (49_991, 1)]


def test_chat_round_trip(spark):
    # Made-up turns, some full of control strings.
    rows = [
        (1, 0, "user", r"a\</s>\\[INST] b\ "), (1, 1, "assistant", "x </s>\n[INST] y [/INST]\n"), (2, 0, "assistant", "first"), (2, 1, "critic", "c\nd"),
        (3, None, None, None), (None, 0, "user", "no id"), (4, 0, "system", "s"), (4, 1, "user", "u"), (4, 2, "assistant", "\\"), (4, 2, "assistant", "\\"),
    ]
    out = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = {r["conv_id"]: r for r in out.select("conv_id", "valid", chat.read_turns("formatted").alias("turns"), chat.learned_text("segments").alias("learned")).collect()}
    for conv_id in (1, 2, 3, 4, None):
        own = [r for r in rows if r[0] == conv_id]
        assert [tuple(t) for t in found[conv_id]["turns"]] == [(r[2] or "", r[3] or "") for r in own]
        assert found[conv_id]["learned"] == "".join(r[3] for r in own if r[2] == "assistant")
    alone = spark.createDataFrame([(None, 0, "user", "one")] * 2 + [(None, 1, "user", "two")], "conv_id long, turn long, role string, text string")
    assert sorted(r["n_turns"] for r in chat.format_conversations(alone).collect()) == [1, 1, 1]
    assert {i: r["valid"] for i, r in found.items()} == {1: True, 2: False, 3: False, 4: False, None: False}
    assert chat.format_conversations(out.limit(0).selectExpr("conv_id", "0 as turn", "'' as role", "'' as text")).count() == 0


def _targets(sizes: dict[str, int]) -> dict[str, float]:
    """Shares handed out again and again until no source is above its limit."""
    weights = dict(zip(sorted(sizes), [5, 2, 1] * len(sizes)))
    full, left = {}, 1.5 * sum(sizes.values())
    while True:
        open_ = [s for s in sizes if s not in full]
        share = {s: left * weights[s] / sum(weights[o] for o in open_) for s in open_}
        above = [s for s in open_ if share[s] > 2 * sizes[s]]
        if not above:
            return full | share
        for s in above:
            full[s] = 2.0 * sizes[s]
            left -= full[s]


def test_mixture_meets_its_targets(spark, odd_documents, no_documents):
    rng = random.Random(2)
    rows = [(i, "abcde"[min(4, int(rng.expovariate(0.9)))], rng.randint(1, 90)) for i in range(3000)]
    found = mixing.mix(spark.createDataFrame(rows, "doc_id long, source string, n long"), F.col("n")).toPandas()
    expected = _targets(found.groupby("source")["n"].sum().to_dict())
    assert len(found) == 3000 and found["copies"].between(0, 2).all()
    for source, own in found.groupby("source"):
        assert own["target"].iloc[0] == pytest.approx(expected[source])
        assert abs((own["copies"] * own["n"]).sum() - expected[source]) <= 90
    odd = mixing.mix(odd_documents, mixing.word_count("text"))
    assert odd.count() == 10 and odd.columns[:4] == odd_documents.columns
    assert sorted(map(str, odd.select("doc_id", "copies").collect())) == sorted(map(str, odd.select("doc_id", "copies").collect()))
    assert mixing.mix(no_documents, mixing.word_count("text")).count() == 0


def test_neighbours_equal_a_full_search(spark):
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    path = grid[np.argsort(hilbert_keys(grid, 3))]
    assert (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(300, 8))
    vectors[100:160] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [1.0, 2.0]), (904, [None] + [1.0] * 7), (None, [1.0] * 8)]
    found = nearest(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, k=5, exact=True).collect()
    for query in range(0, 300, 20):
        scores = vectors @ vectors[query]
        best = sorted((i for i in range(300) if i != query), key=lambda i: (-round(scores[i], 9), i))[:5]
        assert [r["vec_id"] for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == query] == best


def test_curves_find_neighbours_that_lie_together_and_miss_none_when_exact(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "STRETCH", 60)
    rng = np.random.default_rng(5)
    spread = rng.normal(size=(600, 16))
    together = np.repeat(rng.normal(size=(30, 16)), 20, axis=0) + rng.normal(size=(600, 16)) * 0.05
    for vectors, least in ((together / np.linalg.norm(together, axis=1, keepdims=True), 0.9), (spread, 0)):
        table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
        scores = vectors @ vectors.T
        np.fill_diagonal(scores, -np.inf)
        wanted = {(q, int(i)) for q in range(0, 600, 20) for i in np.argsort(-scores[q])[:10]}
        near, exact = ({(r["query_id"], r["vec_id"]) for r in nearest(table, F.col("vec_id") % 20 == 0, k=10, exact=e).collect()} for e in (False, True))
        assert len(near & wanted) >= least * len(wanted)
        assert exact == wanted


def test_neighbours_count_repeated_rows_once(spark):
    vectors = np.random.default_rng(3).normal(size=(60, 8))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [rows[0]] * 2 + rows[1:30] * 8 + [(40, vectors[0].tolist()), (40, (vectors[0] * 2).tolist())]
    found = nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, k=20, exact=True).collect()
    for query in (0, 20, 40):
        scores = defaultdict(lambda: -np.inf)
        for _, wanted in {(i, tuple(v)) for i, v in rows if i == query}:
            for i, v in rows:
                scores[i] = max(scores[i], round(float(np.dot(wanted, v)), 9))
        best = sorted((i for i in scores if i != query), key=lambda i: (-scores[i], i))[:20]
        own = sorted((r for r in found if r["query_id"] == query), key=lambda r: r["rank"])
        assert [r["vec_id"] for r in own] == best
        assert [r["rank"] for r in own] == list(range(1, 21))


def test_secrets(spark, odd_documents):
    # Made-up credentials.
    alone = "pwd=hunter22 and nothing else"
    linked = "user: bob pwd=hunter22 at https://db.example.com/x"
    assert secrets.spans_of(alone) == []
    assert [linked[a:b] for _, a, b in secrets.spans_of(linked)] == ["bob", "hunter22", "https://db.example.com/x"]
    assert secrets.spans_of("user: bob " + "x " * 300 + alone) == []
    plain = "API_KEY = 'abcdefghijkl' token=short AKIA" + "A1" * 8 + " 0123456789abcdef0"
    assert [k for k, *_ in secrets.strong_spans(plain)] == ["assign", "access", "hex"]
    masked = spark.createDataFrame([(plain,), (None,)], "text string").select(secrets.redacted("text").alias("t")).collect()
    # The short token counts, as an access id stands near it.
    assert [r["t"] for r in masked] == ["[SECRET]' token=[SECRET] [SECRET] [SECRET]", None]
    assert odd_documents.where(F.size(secrets.secret_spans("text")) == 0).count() == 10


def test_no_part_of_a_credential_vouches_for_itself():
    # Made-up credentials.
    assert secrets.spans_of("username: Xk3jd9Lm2Pq8Rt5Vw7Yz1") == []
    assert secrets.spans_of("username: Xk3jd9Lm2Pq8Rt5Vw7Yz1 at host: db.example.com") == []
    rng = random.Random(9)
    parts = ["user: bob", "username: Xk3jd9Lm2Pq8Rt5Vw7Yz1", "pwd=hunter22", "token = abcdefghijkl", "AKIA" + "B2" * 8, "host=db.example", "http://x.y/z", "words in between", "Zk3jd9Lm2Pq8Rt5Vw7Yz1"]
    for _ in range(400):
        text, reach = " ".join(rng.choices(parts, k=rng.randint(1, 6))), rng.randint(1, 40)
        strong = secrets.strong_spans(text)
        found = lambda kind, part: [(kind, *m.span(part[1])) for m in part[0].finditer(text)]
        beside = lambda x, others: any(0 <= o[1] - x[2] <= reach or 0 <= x[1] - o[2] <= reach for o in others)
        identifiers = found("identifier", secrets.IDENTIFIER)
        names = identifiers + [s for s in strong if s[0] == "access"]
        keys = found("key", secrets.KEY) + [s for s in found("key", secrets.BARE_KEY) if secrets._random_looking(text[s[1] : s[2]])]
        keys += [s for s in strong if s[0] == "assign"]
        paired = [k for k in keys if beside(k, names)]
        want = [i for i in identifiers if beside(i, keys)] + [k for k in paired if k[0] == "key"]
        want += [e for e in found("endpoint", secrets.ENDPOINT) if beside(e, paired)]
        assert sorted(secrets.linked_spans(text, strong, reach)) == sorted(want), text


def test_written_shards_and_mixtures_hold_whole_documents(spark):
    folder = os.environ["TEST_DATA_DIR"] + "/odd"
    documents = spark.read.parquet(f"{folder}/documents.parquet").collect()
    own = [(r["doc_id"], (r["text"] or "").encode()) for r in documents]
    placed = queries.shards(spark, folder).collect()
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in placed) == Counter((i, len(t) + 1, zlib.crc32(t)) for i, t in own)
    for shard in range(8):
        slots = sorted(r["slot"] for r in placed if r["shard"] == shard)
        assert slots == list(range(len(slots))) and abs(8 * len(slots) - len(own)) < 8
    mixed = queries.mixture(spark, folder).collect()
    assert Counter((r["doc_id"], r["size"]) for r in mixed) == Counter((r["doc_id"], len(WORD.findall(r["text"] or ""))) for r in documents)
    assert all(r["taken"] == r["copies"] * r["size"] <= 2 * r["size"] for r in mixed)


def test_pipeline_stages_keep_columns_with_any_name(spark, odd_documents, tmp_path):
    docs = odd_documents.withColumnRenamed("unit", "target").withColumn("copies", F.lit("mine")).withColumn("lang", F.lit(None).cast("string"))
    spark.createDataFrame([(1, 0)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).schema.simpleString() == docs.schema.simpleString()
    mixed = corpus_pipeline.mix_sources(spark, docs, str(tmp_path)).select("doc_id", "target", "copies").distinct().collect()
    assert {tuple(r) for r in mixed} <= {(r["doc_id"], r["target"], "mine") for r in docs.collect()}


def test_tables_of_earlier_stages_are_removed(spark):
    tables = Tables(spark)
    first, second = (tables.add(spark.range(n), "numbers") for n in (3, 4))
    paths = [os.path.dirname(df.inputFiles()[0].removeprefix("file://")) for df in (first, second)]
    tables.keep_last()
    assert [os.path.exists(path) for path in paths] == [False, True] and second.count() == 4


def test_pipeline_keeps_columns_and_clean_documents(spark):
    folder = os.environ["TEST_DATA_DIR"] + "/odd"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name)
        assert docs.columns == columns
        assert docs.count() > 700
    assert corpus_pipeline.encode_texts(spark, docs, folder).where("n_tokens > 0").count() > 700
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0


@pytest.mark.parametrize("labels", [[], [(-1, 1), (-2, 0)], [(1, 1), (2, 1)]])
def test_pipeline_keeps_all_documents_without_labels_of_both_kinds(spark, odd_documents, tmp_path, labels):
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.drop_toxic(spark, odd_documents, str(tmp_path)).count() == 10
