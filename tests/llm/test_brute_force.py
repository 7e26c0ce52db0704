"""Corpus operators against slow, plain versions that look at everything, on small made-up texts."""

import itertools
import math
import os
import random
import re

import numpy as np

import corpus_pipeline
from keyflow.llm import lattice_samples, subword_quality, toxicity
from keyflow.llm.flat import prefix_sums, span_hashes
from keyflow.llm.labelled import labelled_sample
from keyflow.llm.near_duplicates import near_duplicates


def words(n, seed, letters="abcdefghij"):
    draw = random.Random(seed)
    return ["".join(draw.choices(letters, k=draw.randint(2, 8))) for _ in range(n)]


def shingle_set(text):
    own = re.findall(r"[^\x20\x09-\x0D]+", text.lower())
    return {tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4))} if own else set()


def test_near_duplicates_match_all_pairs(spark):
    """Texts with up to 12 changed words, some of them links between texts that aren't alike themselves."""
    texts = []
    for i in range(40):
        text, draw = words(150, i), random.Random(i)
        for _ in range(i % 5 + 1):
            texts.append(" ".join(text))
            for place in draw.sample(range(150), draw.randint(0, 6)):
                text[place] = f"changed{place}"
    sets = [shingle_set(t) for t in texts]
    classes = list(range(len(texts)))
    alike = []
    for a, b in itertools.combinations(range(len(texts)), 2):
        similarity = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        alike += [similarity] * (similarity > 0)
        if similarity >= 0.8:
            classes = [min(classes[a], classes[b]) if c in (classes[a], classes[b]) else c for c in classes]
    assert min(alike) < 0.8 <= max(alike) and len(set(classes)) > 40
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in near_duplicates(docs).collect()} == dict(enumerate(classes))


def segmentations(word, pieces, weights):
    """All ways to cut some bytes into pieces, or characters without a piece into their bytes: ids and log-weight."""
    if not word:
        yield (), 0.0
    for end in range(1, len(word) + 1):
        head = word[:end]
        if head in weights:
            ways = [((weights[head][0],), weights[head][1])]
        elif len(head) == len(head.decode(errors="ignore").encode()) and len(head.decode()) == 1:
            ways = [(tuple(pieces.byte_ids[b] for b in head), lattice_samples.FALLBACK * end)]
        else:
            continue
        for (ids, weight), (rest, more) in itertools.product(ways, segmentations(word[end:], pieces, weights)):
            yield ids + rest, weight + more


def test_samples_match_a_list_of_all_segmentations(spark):
    pieces = lattice_samples.Pieces(os.environ["TOKENIZER_DIR"])
    weights = {pieces.bytes[i]: (i, w) for i, w in zip(pieces.ids.tolist(), pieces.weights.tolist(), strict=True)}
    text = "the 𐎀 cat"
    parts = [list(segmentations(part.encode(), pieces, weights)) for part in (" the", " 𐎀", " cat")]
    every = {tuple(int(i) for ids, _ in way for i in ids): sum(w for _, w in way) for way in itertools.product(*parts)}
    total = math.log(sum(map(math.exp, every.values())))

    docs = spark.createDataFrame([(1, text), (2, text)], "doc_id long, text string")
    for doc_id in (1, 2):
        rows = lattice_samples.sampled_segmentations(docs, k=len(every) + 5).where(f"doc_id = {doc_id}").collect()
        assert len(rows) == len(every)
        found = {tuple(r.piece_ids): r.log_prob for r in rows}
        assert found.keys() == every.keys()
        assert all(abs(found[ids] - (every[ids] - total)) < 1e-9 for ids in every)

    n = 20_000
    docs = spark.range(n).selectExpr("id AS doc_id", f"'{text}' AS text")
    firsts = lattice_samples.sampled_segmentations(docs).where("sample = 0").groupBy("piece_ids").count().collect()
    drawn = {tuple(r.piece_ids): r["count"] for r in firsts}
    expected = {ids: n * math.exp(w - total) for ids, w in every.items()}
    spread = sum((drawn.get(ids, 0) - e) ** 2 / e for ids, e in expected.items())
    assert spread < len(every) + 5 * math.sqrt(2 * len(every))


def hashed(data):
    data = np.frombuffer(data, np.uint8)
    return int(span_hashes(prefix_sums(data), np.array([0]), np.array([len(data)]))[0])


def mixed(x):
    x %= 1 << 64
    x = (x ^ x >> 30) * 0xBF58476D1CE4E5B9 % (1 << 64)
    x = (x ^ x >> 27) * 0x94D049BB133111EB % (1 << 64)
    return x ^ x >> 31


ODD_TEXTS = [None, "", "one", "ÉTÉ à la plage  plage", "Badword123 x badword, y\nbadword"]


def labelled_tables(spark):
    """Texts of two kinds, told apart by a made-up bad word, and odd ones without labels."""
    rows = [(i, " ".join([*words(25, i), *["badword"] * (i % 2)])) for i in range(120)]
    rows += [(200 + i, t) for i, t in enumerate(ODD_TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    return dict(rows), docs, spark.createDataFrame([(i, i % 2) for i in range(100)], "doc_id long, label int")


def test_toxicity_scores_match_a_sum_over_single_features(spark):
    texts, docs, labels = labelled_tables(spark)
    hashes, weights, bias = toxicity.learn(labelled_sample(docs, labels, toxicity.SAMPLE_PER_LABEL, toxicity.SAMPLE_CHARS))
    weight = dict(zip(hashes.tolist(), weights.tolist(), strict=True))
    assert weight
    for r in toxicity.toxicity_scores(docs, labels).collect():
        own = [w.lower() for w in re.findall(rb"[0-9A-Za-z\x80-\xff]+", (texts[r.doc_id] or "").encode())]
        grams = {hashed(w) for w in own} | {(hashed(w[:n]) + n) % (1 << 64) for w in own for n in toxicity.STEMS if len(w) > n}
        for distance in toxicity.DISTANCES:
            grams |= {mixed(hashed(a) * 3 + hashed(b) + distance) for a, b in zip(own, own[distance:])}
        assert abs(r.score - 1 / (1 + math.exp(-bias - sum(weight.get(g, 0) for g in grams)))) < 1e-9


def test_quality_scores_match_a_mean_over_single_features(spark):
    texts, docs, labels = labelled_tables(spark)
    sample = labelled_sample(docs, labels, subword_quality.SAMPLE_PER_LABEL, subword_quality.SAMPLE_CHARS)
    weights, bias = subword_quality.learn(sample)
    for r in subword_quality.quality_scores(docs, labels).collect():
        data = (texts[r.doc_id] or "").encode()
        own = [hashed(w) for w in re.findall(rb"[^\x20\x09-\x0D]+", data)]
        features = own + [mixed(b - a + 1) for a, b in zip(own, own[1:])]
        features += [hashed(data[i : i + n]) + n for n in subword_quality.GRAMS for i in range(len(data) + 1 - n)]
        mean = sum(float(weights[f % subword_quality.BUCKETS]) for f in features) / max(1, len(features))
        assert abs(r.score - 1 / (1 + math.exp(-mean - bias))) < 1e-4


def test_the_pipeline_keeps_one_clean_document_of_each_text(spark, tmp_path):
    """Good prose, shouted text that is labelled poor, too short texts, exact copies and a near copy."""
    prose = {i: " ".join(words(80, i)) for i in range(60)}
    poor = {100 + i: " ".join(words(80, 100 + i, "XYZW!#")) for i in range(60)}
    changed = prose[7].split()
    changed[40] = "changed"
    extra = {200: "too short", 201: None, 202: prose[5], 203: prose[5].upper(), 204: " ".join(changed)}
    rows = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in (prose | poor | extra).items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, int(i < 100), 0) for i in [*prose, *poor] if i % 100 < 50]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))

    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r.doc_id for r in pieces}
    assert len(kept & {5, 202, 203}) == 1 and len(kept & {7, 204}) == 1
    assert kept - {5, 202, 203, 7, 204} == set(prose) - {5, 7}
    places = {}
    for r in pieces:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for own in places.values():
        ends = list(itertools.accumulate(length for _, length in sorted(own)))
        assert [offset for offset, _ in sorted(own)] == [0, *ends[:-1]] and ends[-1] <= 2048
