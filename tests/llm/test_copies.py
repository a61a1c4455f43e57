import random

from pyspark.sql import functions as F

from hopboard.llm.components import connected_components
from hopboard.llm.lines import drop_repeated_lines, lines_near_earlier, repeated_lines
from hopboard.llm.near_copies import drop_near_copies, near_copy_groups
from hopboard.llm.passages import chunk_ends, repeated_passages
from hopboard.llm import lines as lines_module
from tests.llm.rows import documents, nothing, words


def shingles(text, width):
    found = (text or "").lower().split()
    width = min(width, len(found))
    return {tuple(found[i:i + width]) for i in range(len(found) - width + 1)} if found else set()


def test_components_of_chains_and_stars(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(30)] + [(100, 100 + i) for i in range(1, 40)] + [(7, 7), (None, 3), (5, 4)]
    rng.shuffle(links)
    out = connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b")
    assert {tuple(r) for r in out.collect()} == {(i, 0) for i in range(31)} | {(100 + i, 100) for i in range(40)}
    assert out.count() == 71
    assert connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0


def test_near_copies_equal_brute_force(spark):
    docs = documents(spark)
    sets = {r.doc_id: shingles(r.text, 5) for r in docs.collect()}
    group = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            union = len(sets[i] | sets[j])
            if union and len(sets[i] & sets[j]) >= 0.8 * union:
                group = {k: min(group[i], group[j]) if g in (group[i], group[j]) else g for k, g in group.items()}
    got = {r.id: (r.n_shingles, r.component_id) for r in near_copy_groups(docs).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i in sets if group[i] == i}
    assert near_copy_groups(nothing(spark)).count() == 0


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_near_equal_lines_equal_brute_force(spark):
    rng = random.Random(5)
    lines = {"".join(rng.choices("abcde f", k=rng.randint(12, 25))) for _ in range(40)}
    for line in sorted(lines):
        for _ in range(3):
            at, other = rng.randrange(len(line)), rng.choice("abc")
            lines.add(rng.choice([line[:at] + line[at + 1:], line[:at] + other + line[at:],
                                  other + line[1:at] + line[at + 1:]]))
    lines = sorted(x for x in lines if len(x.strip()) >= 12)
    found = lines_module.document_lines(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string"))
    text = {r.line_hash: r.line for r in found.collect()}
    got = {tuple(sorted((text[r.a], text[r.b]))) for r in lines_module._near_pairs(found, 2, 12).collect()}
    assert got == {(a, b) for i, a in enumerate(lines) for b in lines[i + 1:] if edit_distance(a, b) <= 2}


def test_lines_near_earlier_ones_equal_brute_force(spark):
    rng = random.Random(6)
    lines = ["".join(rng.choices("abé d", k=rng.randint(19, 26))) for _ in range(30)]
    for line in lines[:]:
        for edits in range(5):
            changed = list(line)
            for _ in range(edits):
                changed[rng.randrange(len(changed))] = rng.choice(["", "x", "yz"])
            lines.append("".join(changed))
    rng.shuffle(lines)
    lines += [" " * 20, " " * 22, "short", "short"]
    docs = [(i, "\n".join(lines[i * 9:i * 9 + 9])) for i in range(-(-len(lines) // 9))]
    places = [(i, n, line) for i, text in docs for n, line in enumerate(text.split("\n"), 1) if len(line) >= 20]
    exact = {}
    for at, (i, n, line) in enumerate(places):
        least = min((edit_distance(line, other) for *_, other in places[:at]), default=9)
        if least <= 3:
            exact[i, n] = least
    table = spark.createDataFrame([*docs, (99, None), (None, lines[0])], "doc_id long, text string")
    rows = lines_near_earlier(table).collect()
    assert {(r.id, r.line_no): r.edits for r in rows} == exact and len(rows) == len(exact)
    assert lines_near_earlier(nothing(spark)).isEmpty()


def test_only_keys_that_lines_share_are_stored(spark, work, monkeypatch):
    monkeypatch.setattr(lines_module, "run_dir", lambda spark, job: f"{work}/keys")
    docs = spark.createDataFrame([(1, "the first of two equal lines"), (2, "the first of two equal lanes\nnothing else is like this line")],
                                 "doc_id long, text string")
    assert [tuple(r) for r in lines_near_earlier(docs).collect()] == [(2, 1, 1)]
    holders = spark.read.parquet(f"{work}/keys").groupBy("key").agg(F.count_distinct("line_hash").alias("n")).collect()
    assert holders and all(r.n == 2 for r in holders)


def test_repeated_lines_stay_where_they_are_first(spark):
    long = " ".join(words(8, 12))
    texts = [f"{long}\nown one", f"{long[:-1]}\n\nown two", "own one", None, "", "a\na\nb"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, line_no int")
    out = drop_repeated_lines(docs)
    assert out.columns == docs.columns
    assert {r.doc_id: r.text for r in out.collect()} == {
        0: f"{long}\nown one", 1: "\nown two", 3: None, 4: "", 5: "a\nb"}
    assert {tuple(r) for r in repeated_lines(docs).collect()} == {
        (0, 0, 0, 0), (1, 0, 0, 0), (0, 1, 0, 1), (2, 0, 0, 1), (5, 0, 5, 0), (5, 1, 5, 0)}
    assert drop_repeated_lines(nothing(spark)).count() == repeated_lines(nothing(spark)).count() == 0


def test_texts_that_share_an_id_lose_only_their_own_repeated_lines(spark):
    docs = spark.createDataFrame([(0, "said before"), (1, "said before\nown one"), (1, "only here\nown two")],
                                 "doc_id long, text string")
    assert sorted(r.text for r in drop_repeated_lines(docs).collect()) == ["only here\nown two", "own one", "said before"]


def test_chunks_resist_insertions():
    passage = " ".join(words(9, 80)).encode()
    one, two = b"before it " + passage, b"something longer stands here " + passage
    cuts = [{len(data) - end for end in chunk_ends(data).tolist()} for data in (one, two)]
    assert len(cuts[0] & cuts[1]) > 5
    text = ("Köln " * 200).encode()
    ends = [0, *chunk_ends(text).tolist()]
    assert "".join(text[a:b].decode() for a, b in zip(ends, ends[1:])) == text.decode()
    assert len(chunk_ends(b"")) == 0


def test_shared_passages_are_found_and_others_left_alone(spark):
    passage = " ".join(words(10, 60))
    texts = [" ".join(words(20 + i, 50)) for i in range(6)]
    texts[1] += " " + passage
    texts[4] = f"É {passage} " + texts[4]
    docs = spark.createDataFrame([*enumerate(texts), (9, None), (10, ""), (None, passage)], "doc_id long, text string")
    found = repeated_passages(docs).collect()
    assert {(r.id, r.first_id) for r in found} == {(1, 1), (4, 1)}
    assert all(texts[r.id][r.start:r.end] in passage for r in found)
    assert repeated_passages(nothing(spark)).count() == 0


def test_a_passage_stands_whole_in_its_first_document(spark):
    passage, parts = " ".join(words(40, 60)), " ".join(words(41, 60))
    cuts = chunk_ends(passage.encode()).tolist()
    at = next(a for a, b in zip(cuts[1:], cuts[2:]) if b - a < 60)
    middle = next(cut for cut in chunk_ends(parts.encode()).tolist() if cut > 90)
    one, two = parts[middle - 90:middle], parts[middle - 16:middle + 74]
    texts = [passage[at - 16:at + 70],  # too little of the passage to be its first document
             one, two, one + two[16:],  # two short parts, each from another document
             passage, passage, passage[:200], "again " * 90, "again " * 90]
    texts = [f"{' '.join(words(50 + i, 20))} {text} {' '.join(words(70 + i, 20))}" for i, text in enumerate(texts)]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    found = repeated_passages(docs).collect()
    assert {(r.id, r.first_id) for r in found} == {(4, 4), (5, 4), (6, 4), (7, 7), (8, 7)}
    for r in found:
        part = texts[r.id][r.start:r.end]
        assert len(part) >= 100 and part in texts[r.first_id] and sum(part in text for text in texts) > 1
    assert all(max(r.end - r.start for r in found if r.id == i) > len(passage) - 100 for i in (5, 8))


def test_a_text_that_loses_many_lines_costs_its_length(spark):
    """Two equal documents of many lines; a search through all dropped lines for each would take minutes."""
    text = "\n".join(" ".join(words(i, 3)) for i in range(60_000))
    docs = spark.createDataFrame([(1, text), (2, text + "\nits own"), (3, None)], "doc_id long, text string")
    out = {r.doc_id: r.text for r in drop_repeated_lines(docs).collect()}
    assert out[2] == "its own" and out[3] is None and set(out[1].split("\n")) == set(text.split("\n"))
