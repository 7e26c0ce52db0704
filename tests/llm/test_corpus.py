"""Corpus operators on small made-up texts, against plain Python versions of the same rules."""

import hashlib
import os
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from keyflow.llm import exact_dedup, flat, lattice_samples, line_rules, queries, tokens
from keyflow.llm.best_fit import fit_runs, pack
from keyflow.llm.exact_dedup import combine, drop_exact_duplicates, exact_duplicates, fingerprint
from keyflow.llm.line_rules import clean_documents, quality_rules
from keyflow.llm.near_duplicates import BANDS, _alike, drop_near_duplicates, near_duplicates, text_bands
from keyflow.llm.page_text import page_texts, text_blocks
from keyflow.llm.size_shards import size_shards
from keyflow.llm.subword_quality import drop_low_quality, quality_scores
from keyflow.llm.tables import stored
from keyflow.llm.token_lengths import length_histogram
from keyflow.llm.toxicity import toxicity_scores

SCHEMA = "doc_id long, text string, source string, kept string, length long"
rng = random.Random(7)
WORDS = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(400)]


def prose(n, seed):
    words = random.Random(seed).choices(WORDS, k=n)
    return "\n".join(" ".join(words[i : i + 12]) for i in range(0, n, 12))


NEAR = prose(120, 1)
TEXTS = [
    None, "", " \n\t", "a", "A", "a  b \n c", "Été à", "ÉTÉ À", "x" * 9000, "x" * 8999 + "y", prose(3000, 2),
    NEAR, NEAR.upper(), NEAR.replace(NEAR.split()[50], "changed", 1), prose(120, 3), "日本語 テキスト", "go " * 60,
]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows, with columns whose names clash with those of results."""
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 2}", "k", 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def lowered(text):
    return (text or "").encode().lower()


@pytest.mark.parametrize("bits", [62, 1])
def test_exact_duplicates_match_the_texts(docs, bits):
    groups = {}
    for i, text in enumerate(TEXTS):
        groups.setdefault(lowered(text), []).append(i)
    found = {r.doc_id: r for r in exact_duplicates(docs, bits).collect()}
    assert len(found) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        same = groups[lowered(text)]
        assert (found[i].keep_id, found[i].group_size, found[i].kept) == (max(same), len(same), i == max(same))
        assert found[i].text_sha256 == hashlib.sha256(lowered(text)).hexdigest()


def test_fingerprints_of_parts_combine():
    data = np.frombuffer(os.urandom(10_001), np.uint8)
    for cut in (0, 1, 4096, 9000, 10_001):
        assert combine(fingerprint(data[:cut]), fingerprint(data[cut:]), len(data) - cut) == fingerprint(data)
    plain = 0
    for byte in data.tolist():
        plain = (plain * exact_dedup.BASES[0] + byte) % exact_dedup.PRIME
    assert plain == fingerprint(data)[0]


def test_long_texts_are_digested_in_parts(monkeypatch):
    text = np.frombuffer(b"Some TEXT, " * 5000, np.uint8)
    whole = exact_dedup.digest_of(text)
    monkeypatch.setattr(exact_dedup, "PART", 1000)
    assert exact_dedup.digest_of(text) == whole
    assert whole[0] == hashlib.sha256(text.tobytes().lower()).hexdigest()


def test_used_hash_functions_stay_small_in_tasks():
    data = np.frombuffer(b"a few words " * 9000, np.uint8)
    flat.span_hashes(flat.prefix_sums(data), np.array([0]), np.array([5]))
    assert len(cloudpickle.dumps(flat.span_hashes)) < 100_000


def test_text_statistics_match_plain_python(docs):
    found = {r.doc_id: r for r in quality_rules(docs).collect()}
    for i, text in enumerate(TEXTS):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)} if len(words) < 500 else set()
        want = (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert (found[i].n_words, found[i].word_chars, found[i].n_dup_lines, found[i].n_repeat_words) == want


def test_documents_made_of_boilerplate_are_rejected(spark):
    menu = "home news sport weather about contact privacy terms"
    rows = [(i, f"{prose(30, i + 50)}\n{menu}") for i in range(30)] + [(99, f"{menu}\n{menu}\n{menu} now")]
    docs = spark.createDataFrame([(i, t, "s") for i, t in rows], "doc_id long, text string, source string")
    verdicts = {r.doc_id: r.kept for r in quality_rules(docs).collect()}
    assert [i for i, kept in verdicts.items() if not kept] == [99]


def test_long_passages_are_boilerplate_but_copied_documents_are_not(spark):
    """A notice of 60 words on one line of different texts, and one text in 60 versions that differ in a word."""
    notice, copied = " ".join(prose(60, 900).split()), prose(240, 901).split("\n")
    rows = [(i, f"{prose(100, i + 300)}\n{notice}") for i in range(30)] + [(99, f"{notice}\nall rights reserved")]
    for i in range(60):
        lines = list(copied)
        lines[i % len(lines)] += f" version{i}"
        rows.append((100 + i, "\n".join(lines)))
    docs = spark.createDataFrame([(i, t, "s") for i, t in rows], "doc_id long, text string, source string")
    found = {r.doc_id: r for r in quality_rules(docs).collect()}
    assert [i for i, r in found.items() if not r.kept] == [99]
    assert {r.boilerplate_words for i, r in found.items() if i < 100} == {60}
    assert {r.boilerplate_words for i, r in found.items() if i >= 100} == {0}


def test_the_same_lines_are_boilerplate_on_small_and_large_hosts(spark):
    """25 texts with the same footer, alone on one host and among 13,000 others on another."""
    footer = "imprint contact privacy terms of use"
    rows = [(i, f"{prose(30, i % 25 + 600)}\n{footer}", "small" if i < 25 else "large") for i in range(50)]
    rows += [(i, f"text number {i}", "large") for i in range(50, 13_050)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = quality_rules(docs).where("doc_id < 50").collect()
    assert len(found) == 50 and {r.boilerplate_words for r in found} == {6}


def test_boilerplate_lines_are_removed_from_the_texts(spark):
    """Blank lines stay, and rows with a null or repeated id are cleaned too."""
    footer = "imprint contact privacy terms of use"
    rows = [(None if i < 3 else i // 2, f"\n{prose(30, i + 700)}\n \n{footer.title()}\nend {i}", "s", i) for i in range(30)]
    docs = spark.createDataFrame([*rows, (7, footer, "s", 30)], "doc_id long, text string, source string, n int")
    want = {(i, n): text.replace(f"{footer.title()}\n", "") for i, text, _, n in rows}
    cleaned = clean_documents(docs)
    assert cleaned.columns == docs.columns
    assert {(r.doc_id, r.n): r.text for r in cleaned.collect()} == want
    assert sorted(r.clean_text for r in quality_rules(docs).collect()) == sorted([*want.values(), ""])


def test_token_ids_match_the_tokenizer():
    tokenizers = pytest.importorskip("tokenizers")
    folder = os.environ["TOKENIZER_DIR"]
    plain = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    plain.encode_special_tokens = True
    texts = [*TEXTS, "<|endoftext|> a", "a  b  c 　 d", " lead", "trail ", "it's 12 345,, ok\r\n x", "x\x1c y\x85 z"]
    found = [ids[a:b].tolist() for _, _, ids, at in tokens.Encoder(folder).encode(pa.array(texts)) for a, b in zip(at, at[1:])]
    assert found == [plain.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_packing_is_whole_and_tight(docs):
    rows = pack(docs, limit=64).collect()
    sequences, pieces = {}, {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        pieces.setdefault(r.doc_id, []).append((r.piece, r.start, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    assert len(pieces) == len(TEXTS)
    for own in pieces.values():
        own.sort()
        assert [p for p, _, _ in own] == list(range(len(own)))
        assert all(length == 64 for _, _, length in own[1:])
    assert len(sequences) <= -(-sum(r.length for r in rows) // 64) + 1


def test_runs_pack_like_best_fit_decreasing():
    lengths = [random.Random(i).randint(1, 50) for i in range(300)]
    gaps = []
    for length in sorted(lengths, reverse=True):
        fitting = [g for g in gaps if g >= length]
        if fitting:
            gaps.remove(min(fitting))
        gaps.append((min(fitting) if fitting else 50) - length)
    assert fit_runs({k: lengths.count(k) for k in set(lengths)}, 50)[1] == len(gaps)


def test_length_histogram_answers_every_limit(docs):
    folder = os.environ["TOKENIZER_DIR"]
    lengths = np.concatenate([np.diff(at) for *_, at in tokens.Encoder(folder).encode(pa.array(TEXTS))])
    rows = length_histogram(docs).collect()
    assert {r.n_tokens for r in rows} == set(lengths.tolist())
    for r in rows:
        assert r.truncated_tokens == np.minimum(lengths, r.n_tokens).sum()
        assert r.docs_at_least == (lengths >= r.n_tokens).sum()
        assert r.docs_share == pytest.approx((lengths <= r.n_tokens).mean())


@pytest.mark.parametrize("range_docs", [50_000, 20])
def test_shards_are_even_though_one_text_is_hot(spark, range_docs):
    rows = [(i, "hot text" if i % 3 == 0 else prose(10 + i % 7, i)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    shards = {}
    for r in size_shards(docs, 4, range_docs).collect():
        shards.setdefault(r.shard, []).append((r.slot, r.size))
    assert sorted(shards) == [0, 1, 2, 3]
    sizes = [sum(size for _, size in own) for own in shards.values()]
    assert max(sizes) - min(sizes) < 0.05 * sum(sizes) / 4
    assert all(sorted(slot for slot, _ in own) == list(range(len(own))) for own in shards.values())


@pytest.mark.parametrize("range_docs", [50_000, 200])
def test_equal_texts_beside_a_hot_text_stay_in_one_shard(spark, range_docs):
    rows = [(i, "hot text" if i % 3 == 0 else f"group {i // 9}") for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    shards = {}
    for r in size_shards(docs, 4, range_docs).collect():
        shards.setdefault(rows[r.doc_id][1], set()).add(r.shard)
    assert len(shards.pop("hot text")) > 1
    assert all(len(own) == 1 for own in shards.values())


def test_near_duplicates_share_a_class(docs):
    found = {r.doc_id: r.class_id for r in near_duplicates(docs).collect()}
    assert found[11] == found[12] == found[13] == 11
    assert found[0] == found[1] == found[2] == 0
    assert found[14] == 14 and found[10] == 10
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.where("doc_id in (11, 12, 13)").count() == 1


def test_texts_that_repeat_a_section_are_still_compared(spark):
    """Pairs of over 80 % common shingles, of which one text has a third six times: all that share a bucket are linked."""
    rows = []
    for i in range(40):
        words = [f"w{random.Random(i * 1000 + k).getrandbits(40)}" for k in range(240)]
        changed = [f"x{k}" if k in (10, 60, 110) else w for k, w in enumerate(words)] + words[160:] * 5
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(changed))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    buckets = {r.doc_id: set(r.buckets) for r in text_bands(docs).collect()}
    met = [i for i in range(0, 80, 2) if buckets[i] & buckets[i + 1]]
    found = {r.doc_id: r.class_id for r in near_duplicates(docs).collect()}
    assert len(met) > 20 and all(found[i + 1] == i for i in met)


def test_a_repeated_section_hides_no_link(spark):
    """Made-up pairs of 85 % common shingles, of which one text has a tenth of its own twenty times."""
    rows = []
    for i in range(60):
        words = [f"w{random.Random(i * 1000 + k).getrandbits(40)}" for k in range(240)]
        own = [f"y{i}x{k}" for k in range(36)]
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(words + own * 20))]
    found = {r.doc_id: r.class_id for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(found[i + 1] == found[i] == i for i in range(0, 120, 2))


def test_one_text_of_each_pair_stays_where_one_repeats_a_section(spark):
    """Made-up pairs as above."""
    rows = []
    for i in range(30):
        words = [f"v{random.Random(i * 1000 + k).getrandbits(40)}" for k in range(240)]
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(words + [f"y{i}x{k}" for k in range(36)] * 20))]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.doc_id for r in kept) == list(range(0, 60, 2))


def test_a_text_unlike_the_hub_joins_through_another_of_its_class(spark, monkeypatch):
    """All share one bucket: 0 to 4 are like the hub, 5 is like 4 only."""
    words = [f"w{k}" for k in range(204)]

    def text(changed):
        return " ".join(words[: 204 - changed] + [f"x{k}" for k in range(204 - changed, 204)])

    def one_bucket(docs, carried=()):
        return text_bands(docs, carried).withColumn("buckets", F.array(F.lit(1).cast("long")))

    monkeypatch.setattr("keyflow.llm.near_duplicates.text_bands", one_bucket)
    rows = list(enumerate([text(0), text(1), text(2), text(3), text(16), text(32)]))
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    assert {r.class_id for r in near_duplicates(docs).collect()} == {0}


def shuffled_rows(plan):
    """How many rows the shuffles of a finished plan have written."""
    kind = plan.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        return shuffled_rows(plan.executedPlan())
    if kind.endswith("QueryStageExec"):
        return shuffled_rows(plan.plan())
    written = plan.metrics().apply("shuffleRecordsWritten").value() if kind == "ShuffleExchangeExec" else 0
    return written + sum(shuffled_rows(plan.children().apply(i)) for i in range(plan.children().size()))


def test_only_shingles_of_compared_texts_move(spark):
    rows = [(i, [i // 2 * 10 + k for k in range(9)] + [-i]) for i in range(1, 1001)]
    texts = spark.createDataFrame(rows, "doc_id long, shingles array<int>")
    pairs = spark.createDataFrame([(2, 3), (4, 6)], "a long, b long")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with texts too many to send to every task
    try:
        alike = _alike(pairs, texts, 0.8)
        assert [tuple(r) for r in alike.collect()] == [(2, 3)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert 0 < shuffled_rows(alike._jdf.queryExecution().executedPlan()) < 50


def test_buckets_move_once_to_be_compared(spark, monkeypatch):
    """All but two texts are alone in their buckets, which are too many to send to every task."""
    moved = []

    def counted(df, purpose):
        if purpose.startswith("bucket"):
            df.collect()
            moved.append(shuffled_rows(df._jdf.queryExecution().executedPlan()))
        return stored(df, purpose)

    monkeypatch.setattr("keyflow.llm.near_duplicates.stored", counted)
    texts = [prose(60, i + 900) for i in range(200)]
    docs = spark.createDataFrame(list(enumerate([*texts, texts[0] + " more"])), "doc_id long, text string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert {r.doc_id: r.class_id for r in near_duplicates(docs).collect()} == {i: i % 200 for i in range(201)}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert 201 * BANDS <= sum(moved) < 1.5 * 201 * BANDS


def test_one_row_of_each_text_stays_where_ids_are_null_or_repeated(spark):
    a, b, c, d = (prose(60, i + 800) for i in range(4))
    rows = [(1, a), (1, a), (2, b), (None, b), (None, c), (None, c), (1, d), (None, prose(60, 810))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    want = sorted([(1, a), (2, b), (None, c), (1, d), rows[-1]], key=str)
    for drop in (drop_exact_duplicates, drop_near_duplicates):
        assert sorted((tuple(r) for r in drop(docs).collect()), key=str) == want
    labels = spark.createDataFrame([], "doc_id long, label int")
    assert drop_low_quality(docs, labels).count() == len(rows)


def test_models_learn_and_score_all_rows(spark, docs):
    """Made-up rude and shouting texts, to be told from plain ones."""
    texts = [(i, prose(40, i) + (" blockhead" if i % 2 else "")) for i in range(400)]
    shout = [(i, t.upper() + "!!!" if i % 2 else t) for i, t in texts]
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)], "doc_id long, label int")
    for scores, rows in ((toxicity_scores, texts), (quality_scores, shout)):
        table = spark.createDataFrame(rows, "doc_id long, text string")
        held_out = scores(table, labels).where("doc_id >= 300").collect()
        assert sum((r.score >= 0.5) == r.doc_id % 2 for r in held_out) >= 95
        odd = scores(docs, labels).collect()
        assert len(odd) == len(TEXTS) and all(0 <= r.score <= 1 for r in odd)


def test_page_text_keeps_the_article_only(spark):
    page = (
        "<title>t</title><nav><a href=/>Home</a></nav><div class='cookie-notice'>We use cookies</div><article><h1>A &lt;b&gt;</h1>"
        "<p>One\n two<br>three <i>four</i><p>five</article><script>x='</p>'</script><div id=comments><p>Nice one, thanks!</div><footer>c</footer>"
    )
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "v", "<p")], "page_id long, url string, html string")
    found = {r.page_id: (r.text, r.n_chars) for r in page_texts(pages).collect()}
    assert found[1][0] == "A <b>\n\nOne two three four\n\nfive"
    assert found[2] == ("", 0) and found[1][1] == len(found[1][0])


@pytest.mark.parametrize("attributes", ["data-props='" + '{"a": "<b>"}, ' * 1000 + "'", 'data-x="1" ' * 200])
def test_comments_with_long_attributes_are_furniture(attributes):
    page = f"<main><p>Story</p><div class='comments' {attributes}><p>Nice one</p></div><p>End</p></main>"
    assert [(text, furniture) for text, _, _, furniture, _ in text_blocks(page)] == [("Story", 0), ("Nice one", 1), ("End", 0)]


@pytest.mark.parametrize("part", ['<a "', "<a x='\"", '<a b="c" ', "<a '\"<b \"'", "<" + "a" * 50])
def test_broken_tags_take_linear_time(part):
    start = time.process_time()
    text_blocks(part * 40_000)
    assert time.process_time() - start < 5


def test_segmentations_differ_and_decode(docs):
    pieces = lattice_samples.Pieces(os.environ["TOKENIZER_DIR"])
    rows = lattice_samples.sampled_segmentations(docs, k=3).collect()
    own = {}
    for r in rows:
        assert lattice_samples.decode(r.piece_ids, pieces) == (TEXTS[r.doc_id] or "")
        own.setdefault(r.doc_id, []).append((r.sample, r.perturbed, tuple(r.piece_ids)))
    assert set(own) == set(range(len(TEXTS)))
    for samples in own.values():
        samples.sort()
        assert len({ids for *_, ids in samples}) == len(samples)
        assert [v for _, v, _ in samples] == sorted((v for _, v, _ in samples), reverse=True)


def test_the_segmentation_query_returns_pieces_that_decode_to_every_text(docs, spark, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = queries.document_segmentations(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in rows} == set(range(len(TEXTS)))
    assert all(r.text == (TEXTS[r.doc_id] or "") and len(r.piece_ids) == r.n_pieces for r in rows)


def test_empty_tables_give_empty_results(empty, spark):
    labels = spark.createDataFrame([], "doc_id long, label int")
    for operator in (exact_duplicates, quality_rules, pack, length_histogram, size_shards, near_duplicates, lattice_samples.sampled_segmentations):
        assert operator(empty).count() == 0, operator.__name__
    assert quality_scores(empty, labels).count() == toxicity_scores(empty, labels).count() == 0


def test_spans_stay_within_texts():
    data, offsets = flat.flat_texts(pa.array(["ab", None, "", "c d", " "]))
    starts, ends, first = flat.spans(~flat.SPACE[data], offsets)
    assert [bytes(data[a:b]) for a, b in zip(starts, ends)] == [b"ab", b"c", b"d"]
    assert first.tolist() == [0, 1, 1, 1, 3, 3]


@pytest.mark.parametrize("held", [line_rules.HELD_LINES, 0])
def test_pages_that_are_mostly_template_are_rejected(spark, monkeypatch, held):
    """Pages of a host with 100 words of template and 12 or 400 of their own, and a row whose columns clash with inner names."""
    monkeypatch.setattr(line_rules, "HELD_LINES", held)
    template = prose(100, 70)
    rows = [(i, f"{template}\n{prose(12 if i < 60 else 400, i + 1000)}", "s", i) for i in range(90)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, row_key int").repartition(3)
    found = {r.doc_id: r for r in quality_rules(docs).collect()}
    assert [found[i].kept for i in range(90)] == [i >= 60 for i in range(90)]
    assert {r.boilerplate_words for r in found.values()} == {100}
    cleaned = clean_documents(docs).collect()
    assert {(r.row_key, r.text) for r in cleaned} == {(i, text[len(template) + 1 :]) for i, text, *_ in rows[60:]}
