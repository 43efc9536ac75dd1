"""Document operators against plain Python versions on small made-up texts."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from retainlab.llm import lines, mixing, near_duplicates, packing, repeats, toxicity

# Made-up words and documents: copies, edited copies, repeated passages, blank, long and null texts.
RNG = random.Random(4)
WORDS = ["".join(RNG.choices("abcdefghij", k=RNG.randint(2, 9))) for _ in range(400)]


def prose(n):
    return " ".join(RNG.choices(WORDS, k=n))


def corpus():
    base, passage = prose(200), prose(60)
    texts = [None, "", " \n\t", "one", "One", "a b c d", prose(9000), base, base, base.upper(), passage + " " + prose(40), prose(50) + "\n" + passage]
    for _ in range(12):
        words = base.split()
        for _ in range(RNG.randint(1, 9)):
            words[RNG.randrange(len(words))] = "edited"
        texts.append(" ".join(words))
    return [(i, t) for i, t in enumerate(texts + [prose(80) for _ in range(20)])]


@pytest.fixture(scope="module")
def rows():
    return corpus()


@pytest.fixture(scope="module")
def docs(spark, rows):
    """With columns whose names the operators use themselves."""
    table = spark.createDataFrame(rows, "doc_id long, text string")
    return table.withColumns({"id": F.lit("x"), "key": F.lit(None).cast("string"), "n": F.lit(1)})


def test_near_duplicates_match_brute_force(docs, rows):
    sets = {}
    for i, t in rows:
        w = (t or "").encode().lower().split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == {i: (len(sets[i]), root[i], root[i] == i) for i in sets}


def test_sketches_take_two_bytes_a_register(spark, rows):
    table = spark.createDataFrame(rows, "id long, text string")
    assert {len(r.registers) for r in near_duplicates.sketches(table).collect()} == {2 * near_duplicates.REGISTERS}
    # Members with the smallest possible draws and sets without any still fit, in order.
    empty, full = near_duplicates.registers(np.arange(200_000, dtype=np.uint64), np.ones(200_000, np.int64), 2).astype(int)
    assert (0 < empty).all() and (empty < full).all()


def test_parts_of_large_sets_tell_similar_from_unlike():
    rng = np.random.default_rng(1)
    for size in (100, 5000):
        for shared, reaches in ((0.9, True), (0.3, False)):
            union = np.unique(rng.integers(0, 2**64, size, np.uint64))
            mixed = rng.permutation(union)
            cut, rest = int(size * shared), (size - int(size * shared)) // 2
            x, y = np.sort(mixed[: cut + rest]), np.sort(np.r_[mixed[:cut], mixed[cut + rest :]])
            part = near_duplicates.LEAST
            assert near_duplicates.part_reaches(x[:part], y[:part], 75) == reaches


def without_repeats(rows):
    """Sizes and remaining bytes of each text, by a look at every string of 100 bytes."""
    seen, want = set(), {}
    for i, t in rows:
        x = (t or "").encode()
        gone = np.zeros(len(x), bool)
        for k in range(len(x) - 99):
            if x[k : k + 100] in seen:
                gone[k : k + 100] = True
            seen.add(x[k : k + 100])
        kept = bytes(np.frombuffer(x, np.uint8)[~gone])
        want[i] = (len(x), int(gone.sum()), int((gone & ~np.r_[False, gone[:-1]]).sum()), hashlib.sha256(kept).digest())
    return want


def repeats_removed(docs):
    return {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).digest()) for r in repeats.remove_repeats(docs).collect()}


@pytest.mark.parametrize("hot", [2_000, 3])
def test_repeats_match_brute_force(docs, rows, monkeypatch, hot):
    monkeypatch.setattr(repeats, "HOT", hot)
    assert repeats_removed(docs) == without_repeats(rows)


@pytest.mark.parametrize("hot", [2_000, 3])
def test_repeats_of_short_passages_and_periodic_texts(spark, monkeypatch, hot):
    # Made-up texts: passages of about 100 bytes between other words, at the edges too, and texts of one period.
    monkeypatch.setattr(repeats, "HOT", hot)
    passage = prose(60)
    texts = [prose(n % 7 * 5) + passage[n % 5 : 95 + n] + prose(n % 3 * 9) for n in range(24)]
    texts += ["ab" * 90, "x" + "ab" * 120, "a" * 99, "a" * 100, "a" * 300, "abc" * 70 + prose(20), texts[3], texts[3]]
    rows = list(enumerate(texts))
    # A row that is repeated is no repetition of itself.
    found = repeats_removed(spark.createDataFrame([*rows, rows[0], rows[-1]], "doc_id long, text string"))
    assert found == without_repeats(rows)


def test_a_frequent_passage_makes_few_rows(spark, monkeypatch):
    # Made-up documents that share one passage.
    passage = prose(300)
    rows = [(i, f"{prose(20)} {passage} {prose(20)}") for i in range(100)]
    monkeypatch.setattr(repeats, "HOT", 50)
    spread, made = repeats.spread_ranges, []

    def counted(around, length):
        made.append((around.count(), around.select(F.explode("ids")).count()))
        return spread(around, length)

    monkeypatch.setattr(repeats, "spread_ranges", counted)
    assert repeats_removed(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)) == without_repeats(rows)
    [(found, places)] = made
    assert found < places / 4


def test_merged_runs_are_sorted_with_their_shared_lengths():
    rows = sorted((bytes(RNG.choices(b"ab", k=12)), i) for i in range(300))
    runs = [repeats.front_coded(rows[k::5]) for k in range(5)]
    merged = list(repeats.merged(runs))
    assert [s for _, s, _ in merged] == [s for s, _ in rows]
    before = b""
    for n, suffix, _ in merged:
        assert n == len(os.path.commonprefix([before, suffix]))
        before = suffix


def test_packing_gives_back_every_token(docs, rows):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    odd = [(100, "a  b \n c<|endoftext|> d"), (101, " it's  "), (102, "é x  y")]
    table = docs.select("doc_id", "text").union(docs.sparkSession.createDataFrame(odd, "doc_id long, text string"))
    pieces = packing.pack_documents(table, path, with_ids=True).toPandas().sort_values(["doc_id", "start"])
    tokenizer = Tokenizer.from_file(path)
    for i, t in rows + odd:
        own = pieces[pieces.doc_id == i]
        ids = tokenizer.encode(t or "", add_special_tokens=False).ids + [0]
        assert np.concatenate(own.ids.tolist()).tolist() == ids and set(own.doc_tokens) == {len(ids)}
        assert [zlib.crc32(np.asarray(x, "<u4").tobytes()) for x in own.ids] == own.ids_crc32.tolist()
    for _, s in pieces.sort_values("offset").groupby("sequence_id"):
        assert s.offset.tolist() == (s.length.cumsum() - s.length).tolist() and s.length.sum() <= 1024


def test_mix_meets_its_targets(spark):
    made = [(i, ["a", "b", None][i % 3] if i % 7 else "a", i % 40) for i in range(900)]
    table = spark.createDataFrame(made, "doc_id long, source string, size long")
    mix = mixing.mix_sources(table, F.element_at(F.array(F.lit(20), F.lit(1), F.lit(1)), (F.col("source_rank") + 1).cast("int")))
    found = mix.toPandas()
    per = found.groupby("source", dropna=False).agg({"size": "sum", "target": "first", "taken": "sum"})
    assert per.target.sum() == pytest.approx(found["size"].sum()) and (per.target <= 3 * per["size"] + 1e-6).all()
    assert ((per.taken - per.target).abs() <= 40).all() and (found.taken <= 3 * found["size"]).all()
    assert sorted(map(str, mix.collect())) == sorted(map(str, mix.collect()))


def test_recurring_templates_go_and_copies_stay(spark):
    # Made-up log lines that differ in a number and a name; one document has forty copies.
    noted = [(i, f"{prose(30)}\nPrinted at terminal no {i} by {WORDS[i]} today\n{prose(30)}") for i in range(40)]
    copies = [(100 + i, "a line of its own here\nand a second line here") for i in range(40)]
    table = spark.createDataFrame([*noted, *copies, (200, None), (201, "")], "doc_id long, text string")
    got = {r.doc_id: r for r in lines.drop_recurring_lines(table).collect()}
    assert all(got[i].text == t.split("\n")[0] + "\n" + t.split("\n")[2] for i, t in noted)
    assert all(got[i].text == t for i, t in copies) and got[200].text is None and got[201].text == ""


def test_a_line_of_many_documents_goes_however_few_words_they_use(spark):
    # Made-up documents of a small vocabulary, with one notice, some of them with a rule repeated after each line.
    few = WORDS[:60]
    notice, rule = "all rights reserved by the owners of this site " * 3, "end of this part"
    made = [(i, "\n".join([notice] + [" ".join(RNG.choices(few, k=30)) + (f"\n{rule}" if i % 2 else "") for _ in range(7)])) for i in range(600)]
    base = " ".join(RNG.choices(few, k=200)).split()
    edited = [[*base] for _ in range(100)]
    for words in edited:
        for _ in range(4):
            words[RNG.randrange(200)] = RNG.choice(WORDS)
        words[100] += "\na line that only copies of this document hold\n"
    copies = [(1000 + i, " ".join(words)) for i, words in enumerate(edited)]
    got = {r.doc_id: r.text for r in lines.drop_recurring_lines(spark.createDataFrame([*made, *copies], "doc_id long, text string")).collect()}
    assert all(got[i] == "\n".join(x for x in t.split("\n") if x not in (notice, rule)) for i, t in made)
    assert all(got[i] == t for i, t in copies)


def test_a_recurring_line_goes_whatever_else_starts_like_it(spark):
    # Made-up notices with a varying name early in the line, among few or many other lines that start alike.
    rng = random.Random(9)
    some = lambda n: " ".join(rng.choices(WORDS, k=n))
    notes = [(i, f"{some(30)}\nit was seen {WORDS[-i - 1]} by {WORDS[i]} who keeps the door of this house\n{some(30)}") for i in range(60)]
    for others in (0, 3000):
        made = notes + [(100 + i, f"it was seen {some(10)}") for i in range(others)]
        got = {r.doc_id: r.text for r in lines.drop_recurring_lines(spark.createDataFrame(made, "doc_id long, text string")).collect()}
        assert all(got[i] == t.split("\n")[0] + "\n" + t.split("\n")[2] for i, t in notes)
        assert all(got[i] == t for i, t in made[len(notes):])


def test_short_recurring_lines_go(spark):
    # Made-up pages with a link text; their numbers differ, so each is a line of its own.
    made = [(i, f"{prose(30)}\n\nRead  more\nNo {i}\nAdvertisement\n{prose(30)}") for i in range(30)]
    got = {r.doc_id: r.text for r in lines.drop_recurring_lines(spark.createDataFrame(made, "doc_id long, text string")).collect()}
    assert got == {i: t.replace("Read  more\n", "").replace("Advertisement\n", "") for i, t in made}


def test_toxicity_is_learned_from_some_of_the_toxic_texts(spark):
    # "vile" and "foul" stand for insults; half of the toxic texts carry no label.
    made = [(i, prose(30) + (" vile" if i % 8 == 0 else " foul" if i % 8 == 1 else "")) for i in range(800)]
    table = spark.createDataFrame([*made, (900, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 8 < 2)) for i in range(400)], "doc_id long, toxic int")
    model = toxicity.train(table, labels)
    flagged = {r.doc_id for r in toxicity.score_documents(table, model).where("score >= 0.5").collect()}
    assert flagged == {i for i in range(800) if i % 8 < 2}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, source string, size long, toxic int")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert near_duplicates.near_duplicates(none).count() == 0
    assert repeats.remove_repeats(none).count() == 0
    assert lines.drop_recurring_lines(none).count() == 0
    assert packing.pack_documents(none, path).count() == 0
    assert mixing.mix_sources(none, F.lit(1)).count() == 0
    assert toxicity.score_documents(none, toxicity.train(none, none)).count() == 0


def test_dropped_lines_do_not_depend_on_partitions(spark):
    # Made-up documents that share a line with three varying words and one with seven.
    rng = random.Random(8)
    texts = [f"{prose(30)}\nthis page was last seen by {' '.join(rng.choices(WORDS, k=3))}\nthis page was {' '.join(rng.choices(WORDS[:4], k=7))}\n{prose(30)}" for _ in range(400)]
    docs, found, before = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), [], spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for parts in (1, 4, 64):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            found.append({r.doc_id: r.lines_dropped for r in lines.drop_recurring_lines(docs).collect()})
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == found[1] == found[2] and min(found[0].values()) >= 1
