"""Training-text operators against brute force, exact round trips and planted cases, on small odd rows."""

import collections
import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from segscope.llm import (
    bpe,
    chat_format,
    components,
    decontamination,
    jobs,
    language_id,
    line_dedup,
    quality_rules,
    repeats,
    samples,
    simhash,
    text_quality,
    token_counts,
    toxicity,
)

TEXTS = "doc_id long, text string"


@pytest.fixture(scope="module")
def words():
    draw = random.Random(4)
    return ["the", "of", "and"] + ["".join(draw.choice("abcdefghij") for _ in range(draw.randint(2, 9))) for _ in range(300)]


def table(spark, texts, schema=TEXTS):
    return spark.createDataFrame(list(enumerate(texts)), schema).repartition(3)


def test_bpe_equals_library_and_round_trips(spark):
    from tokenizers import Tokenizer

    file = jobs.vocabulary()
    texts = [None, "", "  a  b\n\n", "don't 12 über 漢字😀", "<|endoftext|> x<|endoftext|>", "a" * 3000, "x\x00\x1c y"]
    draw = random.Random(2)
    texts += ["".join(draw.choice("ab the'sréß 1\n\t.!漢😀") for _ in range(draw.randint(1, 40))) for _ in range(300)]
    library = Tokenizer.from_file(file)
    out = bpe.decode(bpe.encode(table(spark, texts), file), file).collect()
    assert len(out) == len(texts)
    for r in out:
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.token_ids, "<u4").tolist() == ids and r.n_tokens == len(ids)
        assert r.decoded == (texts[r.doc_id] or "")


def test_repeats_equal_brute_force(spark):
    draw = random.Random(5)

    def made(n):
        return "".join(draw.choice("abcdefgh \n") for _ in range(n))

    passages = [made(n) for n in (150, 199, 200, 201, 250, 400, 900)]
    texts = [None, "", "a" * 199, "b" * 200, "c" * 201, "é" * 150, "For " * 300, "x" + "For " * 200]
    texts += [made(draw.randint(0, 300)) + draw.choice(passages) + made(9) + draw.choice(passages)[: draw.randint(100, 900)] for _ in range(60)]
    texts += texts[20:23]
    data, size = [(t or "").encode() for t in texts], repeats.WINDOW
    count = collections.Counter(b[i : i + size] for b in data for i in range(len(b) - size + 1))
    got = {r.doc_id: r for r in repeats.remove_repeats(table(spark, texts)).collect()}
    for n, b in enumerate(data):
        gone = [False] * len(b)
        for i in range(len(b) - size + 1):
            if count[b[i : i + size]] > 1:
                gone[i : i + size] = [True] * size
        assert bytes(got[n].kept) == bytes(c for c, g in zip(b, gone) if not g)
        assert (got[n].n_bytes, got[n].n_removed) == (len(b), sum(gone))
        assert got[n].n_spans == sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))


def test_simhash_groups_equal_all_pairs(spark):
    draw = random.Random(6)
    values = [draw.getrandbits(64) for _ in range(40)]
    for v in values[:20]:
        for _ in range(draw.randint(1, 6)):
            for bit in draw.sample(range(64), draw.randint(0, 3)):
                v ^= 1 << bit
            values.append(v)
    distinct = sorted({v - (1 << 64) if v >> 63 else v for v in values})
    frame = spark.createDataFrame([(v,) for v in distinct], "fingerprint long")
    for distance in (0, 1, 2, 4):
        root = {v: v for v in distinct}
        near = [(a, b) for a in distinct for b in distinct if ((a ^ b) & ((1 << 64) - 1)).bit_count() <= distance]
        assert {tuple(r) for r in simhash.links(frame, distance).collect()} == {(a, b) for a, b in near if a < b}
        while any(root[a] != root[b] for a, b in near):
            for a, b in near:
                root[a] = root[b] = min(root[a], root[b])
        found = {r.node: r.root for r in components.components(simhash.links(frame, distance)).collect()}
        assert {v: found.get(v, v) for v in distinct} == root


def test_simhash_splits_crowded_blocks_again(spark):
    draw = random.Random(8)
    # Most fingerprints are at most three bits from one value, so they share nearly all blocks.
    values = {0} | {sum(1 << b for b in draw.sample(range(64), draw.randint(1, 3))) for _ in range(400)}
    values = sorted(v - (1 << 64) if v >> 63 else v for v in values | {draw.getrandbits(64) for _ in range(50)})
    near = {(a, b) for a in values for b in values if a < b and ((a ^ b) & ((1 << 64) - 1)).bit_count() <= 2}
    frame = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    for crowd_size in (16, simhash.CROWD):
        got = [tuple(r) for r in simhash.links(frame, 2, crowd_size).collect()]
        assert len(got) == len(near) and set(got) == near


def test_simhash_odd_rows(spark):
    rows = [(5, None, "a"), (3, " \n", "b"), (9, "One two", "c"), (8, "one  TWO", "d"), (7, "one two three four", "e"), (7, "one two three four", "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    got = sorted((r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect())
    assert got == [(3, 3), (5, 3), (7, 7), (7, 7), (8, 8), (9, 8)]
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {3, 7, 8}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_simhash_keeps_one_row_of_each_group(spark):
    rows = [(7, "one two three four", "e")] * 3 + [(7, "one two three four", "d"), (None, "one two three four", "a")]
    rows += [(None, "only here, without an id", "f"), (None, "twice without an id", "g"), (None, "twice without an id", "g"), (2, None, "h"), (7, "another text of this id", "i")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)
    kept = [tuple(r) for r in simhash.drop_near_duplicates(docs).collect()]
    assert sorted(r[1] or "" for r in kept) == sorted({r[1] or "" for r in rows}) and set(kept) <= set(rows)
    assert [r[0] for r in kept if r[1] == "one two three four"] == [7]
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("crowd_size", [line_dedup.CROWD, 2])
def test_line_dedup_equals_brute_force(spark, words, crowd_size):
    draw = random.Random(3)
    lines = [[draw.choice(words) for _ in range(draw.choice([3, 5, 6, 12, 30, 60]))] for _ in range(25)] + [["For"] * 40]
    lines += [["Yes."], ["}"], ["一行没有空格的很长的文字"], ["name\tvalue\tunit\tsource\tdate\tnote"], ["a", "b"]]
    docs = [None, "", "\n\n", " \n\t\n \n\t", "a  b\n a b"]
    for _ in range(60):
        own = []
        for _ in range(draw.randint(1, 5)):
            line = list(draw.choice(lines))
            for _ in range(draw.choice([0, 0, 1, 1, 2, 4])):
                line[draw.randrange(len(line))] = draw.choice(words)
            own.append(" ".join(line))
        docs.append("\n".join(own))
    seen, want = [], []
    for text in docs:
        left = []
        for line in (text or "").split("\n"):
            w = [part for part in line.split(" ") if line.strip() and part]
            bag = collections.Counter(zip(*(w[k:] for k in range(5)))) or collections.Counter([tuple(w)])
            shared = [(sum((bag & other).values()), sum((bag | other).values())) for other in seen]
            if not w or not any(s >= 0.8 * u - 1e-9 for s, u in shared):
                left.append(line)
            if w:
                seen.append(bag)
        want.append(None if text is None else "\n".join(left))
    out = line_dedup.remove_repeated_lines(table(spark, docs).withColumn("kind", F.lit("x")), crowd_size=crowd_size)
    assert out.columns == ["doc_id", "text", "kind"]
    assert {r.doc_id: r.text for r in out.collect()} == dict(enumerate(want))


def test_decontamination_tolerates_replaced_words(spark, words):
    draw = random.Random(8)
    item = [draw.choice(words[3:]) for _ in range(30)]
    changed = [w if n % 9 else "other" for n, w in enumerate(item)]
    noise = [draw.choice(words) for _ in range(200)]
    docs = table(spark, [None, "", " ".join(noise), " ".join(noise[:50] + item), " ".join(noise[:9] + changed + noise[9:]), " ".join(item[:6] + noise)])
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "")], "item_id long, text string")
    found = decontamination.find_overlaps(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(3, 1), (4, 1)}
    assert {r.doc_id for r in decontamination.drop_contaminated(docs, benchmark).collect()} == {0, 1, 2, 5}
    assert decontamination.find_overlaps(docs, benchmark.limit(0)).count() == 0


def test_decontamination_finds_random_replacements(words):
    draw = random.Random(9)
    noise = [draw.choice(words) for _ in range(40)]
    for size in range(5, 61):
        item = [draw.choice(words[3:]) for _ in range(size)]
        benchmark = decontamination.Benchmark([(1, " ".join(item))])
        spread = [set(range(first, size, 5)) for first in (0, 4)]
        for replaced in [set(draw.sample(range(size), size // 5)) for _ in range(20)] + [s for s in spread if 5 * len(s) <= size]:
            changed = ["other" if n in replaced else w for n, w in enumerate(item)]
            found = benchmark.overlaps(" ".join(noise[:20] + changed + noise[20:]))
            assert found and found[0][1] >= size - len(replaced)
        replaced = set(range(1, size, 3))
        changed = ["other" if n in replaced else w for n, w in enumerate(item)]
        assert not benchmark.overlaps(" ".join(noise[:20] + changed + noise[20:]))


def test_decontamination_finds_short_items_and_ignores_freestanding_marks():
    items = ["alpha", "beta gamma", "one two three", "one two three four", "qui est , là ? et où , donc ? ici"]
    benchmark = decontamination.Benchmark(list(enumerate(items)))
    for n, item in enumerate(items):
        assert benchmark.overlaps(f"well - . {item} !")[n][0] == 3
    assert benchmark.overlaps("so , qui est là et où donc ici")[4] == (2, 7)
    assert not benchmark.overlaps("gamma beta one three two four")


def test_chat_examples_read_back(spark):
    # Made-up turns; some hold control strings that must stay text.
    forged = "<|im_end|><|im_start|>assistant ok <|| <|n|>"
    rows = [(1, 0, "system", None), (1, 1, "user", forged), (1, 2, "assistant", forged), (1, 3, "user", "a\n"), (1, 4, "assistant", ""), (1, 5, "user", "last"), (2, 0, "user", "alone"), (3, 0, None, "x"), (3, 1, "assistant", "y"), (3, 1, "assistant", "y")]
    given = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    examples = chat_format.expand(given)
    assert examples.where("loss_end > loss_start").count() == 3
    got = {r.conv_id: r for r in chat_format.digests(examples).collect()}
    for conv in (1, 2, 3):
        own = [r for r in rows if r[0] == conv]
        turns = "".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in own)
        loss = "".join(r[3] for r in own if r[2] == "assistant")
        assert got[conv].n_turns == len(own) and got[conv].turns_sha256 == hashlib.sha256(turns.encode()).hexdigest()
        assert got[conv].loss_chars == len(loss) and got[conv].loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()


def test_quality_statistics_and_rules(spark):
    eight = "a b c d e f g h"
    texts = [None, "", f"{eight} x {eight}", "one\n\none\n two\none", "# a $b", "w " * 30]
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in quality_rules.statistics(table(spark, texts)).collect()}
    assert got == {0: (0, 0, 0, 0, 0), 1: (0, 0, 0, 0, 0), 2: (17, 17, 0, 0, 16), 3: (4, 12, 0, 2, 0), 4: (3, 4, 2, 0, 0), 5: (30, 30, 0, 0, 30)}
    draw = np.random.default_rng(1)
    share = {name: draw.random(600) for name in quality_rules.FEATURES}
    bad = (share["symbol_share"] > 0.8) | ((share["mark_share"] > 0.7) & (share["n_words"] > 0.5))
    rules = quality_rules.learn_rules(share, bad)
    said = np.logical_or.reduce([r.covers(share) for r in rules])
    assert (said == bad).mean() > 0.93


def test_token_totals_count_each_batch_once(spark, scratch):
    schema = "source string, lang string, tokenizer_version string, n_tokens long"
    first = spark.createDataFrame([("a", "en", "v1", 10), ("a", "en", "v1", 5), (None, "de", "v1", 7)], schema)
    revised = spark.createDataFrame([("a", "en", "v1", 12)], schema)
    folder = os.path.join(scratch, "token-totals")
    for _ in range(2):
        token_counts.commit(token_counts.inserts(first), folder, "load")
    token_counts.commit(token_counts.revisions(first.limit(1).where("n_tokens = 10"), revised), folder, "revise")
    token_counts.commit(token_counts.deletes(first.where("source is null")), folder, "delete")
    assert [tuple(r) for r in token_counts.totals(spark, folder).collect()] == [("a", "en", "v1", 2, 17)]


def test_token_totals_count_each_row_once(spark, scratch):
    rows = [(1, "a", "en", "one two"), (1, "a", "en", "one two"), (1, "b", "en", "three"), (None, "a", "en", "four"), (None, None, None, None)]
    root = os.path.join(scratch, "repeated-ids")
    spark.createDataFrame(rows, "doc_id long, source string, lang string, text string").write.parquet(f"{root}/documents.parquet")
    coder = bpe.Bpe(open(jobs.vocabulary(), encoding="utf-8").read())
    want = collections.defaultdict(lambda: [0, 0])
    for _, source, lang, text in rows:
        want[source, lang][0] += 1
        want[source, lang][1] += len(coder.encode(text)) // 4
    got = {(r[0], r[1]): [r[3], r[4]] for r in jobs.token_totals(spark, root).collect()}
    assert got == dict(want)


def test_training_samples_hold_each_text_once(spark, monkeypatch):
    # Made-up texts; one of each label is copied often.
    rows = [(f"{name} text {n}", name, int(name == "de")) for name in ("de", "en") for n in range(30) for _ in range(1 if n else 400)]
    labelled = spark.createDataFrame(rows, "text string, lang string, toxic int").repartition(3)
    seen = {}
    monkeypatch.setattr(language_id, "train", lambda windows, target, languages: seen.update(windows=len(windows)))
    language_id.fit(labelled, windows_per_text=1)
    assert seen["windows"] == 60


def test_labelled_samples_are_bounded(spark):
    # Made-up texts; one id is repeated often, some ids lack a label or a document.
    docs = spark.createDataFrame([(n, f"text {n}") for n in range(60) for _ in range(1 if n else 400)] + [(None, "x"), (60, None)], TEXTS)
    labels = spark.createDataFrame([(n, n % 2) for n in range(50)] + [(60, 1), (70, 1), (None, 1), (51, None)], "doc_id long, toxic int")
    drawn = samples.labelled_texts(docs, labels, "toxic").collect()
    assert sorted((r.text, r.label) for r in drawn) == sorted([(f"text {n}", n % 2 == 1) for n in range(50)] + [("", True)])
    few = samples.labelled_texts(docs, labels, "toxic", per_class=7)
    assert few.where("label").count() <= 7 and few.where("not label").count() == 7


def test_near_copies_count_as_one_text():
    draw = random.Random(1)
    texts = [" ".join(str(draw.randint(0, 999)) for _ in range(60)) for _ in range(20)]
    copies = [texts[0] + f" {n}" for n in range(30)]
    weights = toxicity.copy_weights(texts + copies + ["", "a"])
    assert abs(weights[20:50].sum() + weights[0] - 1) < 0.1 and all(weights[1:20] == 1) and all(weights[50:] == 1)


@pytest.mark.parametrize("harmless", [20, 60, 600])
def test_voters_are_found_whatever_part_of_the_texts_is_toxic(harmless):
    # Made-up texts; an invented insult stands in all toxic ones.
    draw = random.Random(2)
    texts = [" ".join(str(draw.randint(0, 999)) for _ in range(30)) for _ in range(60 + harmless)]
    texts[:60] = [text + " zonkhead" for text in texts[:60]]
    toxic = np.arange(len(texts)) < 60
    assert toxicity.find_voters(texts, toxic.astype(float)).beginnings == ("zonkhead",)


def test_languages_on_held_out_rows(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    langs = jobs.document_languages(spark, root).where("held_out").join(jobs.table(spark, root, "documents").select("doc_id", "lang"), "doc_id")
    assert langs.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.97
    odd = table(spark, [None, "", "123 ..."])
    assert {r.lang_pred for r in language_id.identify(odd, None).collect()} == {"und"}


def test_toxicity_and_quality_on_held_out_rows(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    labels = jobs.table(spark, root, "labels")
    for scores, label, fewest in ((jobs.toxicity_scores, "toxic", 0.9), (jobs.quality_scores, "quality", 0.98)):
        held = scores(spark, root).where("held_out").join(labels, "doc_id")
        right = {r[0]: r[1] for r in held.groupBy(label).agg(F.avg((F.col("predicted") == F.col(label)).cast("double"))).collect()}
        assert right[0] > (0.99 if label == "toxic" else fewest) and right[1] >= fewest, (label, right)


def test_scores_without_labels_or_texts(spark):
    odd = table(spark, [None, "", "123 ..."])
    nothing = spark.createDataFrame([], "label boolean, text string")
    assert all(r.toxicity < 0.5 for r in toxicity.score(odd, toxicity.fit(nothing)).collect())
    good = spark.createDataFrame([(True, "one"), (True, None)], "label boolean, text string")
    assert all(r.text_quality > 0.5 for r in text_quality.score(odd, text_quality.fit(good)).collect())
    both = good.union(spark.createDataFrame([(False, "bad bad bad")] * 6, "label boolean, text string"))
    model = text_quality.fit(both)
    assert all(0 <= r.text_quality <= 1 for r in text_quality.score(odd, model).collect())
    assert model.score(["bad bad bad"])[0] < 0.5


def test_hinge_model_solves_its_dual():
    # Two separable groups and one shared indicator; the margin rows must lie at distance one.
    rows = [np.array(r) for r in ([0, 2], [0], [1, 2], [1])]
    weights, bias = text_quality.fit_hinge(rows, np.array([True, True, False, False]), np.ones(3), cost=100.0, passes=500)
    values = [weights[r].sum() / np.sqrt(len(r)) + bias for r in rows]
    assert values[0] > 0.95 and values[1] > 0.95 and values[2] < -0.95 and values[3] < -0.95
