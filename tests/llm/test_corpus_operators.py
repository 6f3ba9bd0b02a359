"""Training-data operators against brute force, on small tables made up for these tests."""

import hashlib
import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from dayloom.llm import (
    cutting_stock,
    exact_dedup,
    html_text,
    mixing,
    near_dedup,
    packing,
    personal_data,
    quality,
    substring_dedup,
    toxicity,
)
from dayloom.llm.scratch import Scratch
from dayloom.llm.tokens import default_tokenizer, encoder

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = re.compile(r"[^ \t-\r]+")


def prose(seed, n):
    r = np.random.default_rng(seed)
    return " ".join("".join(r.choice(list("abcdefgh"), r.integers(2, 8))) for _ in range(n))


def odd_texts():
    base = prose(1, 200)
    near = base.split()
    near[100] = "changed"
    passage = prose(2, 60)
    return [
        base, base, " ".join(near), None, "", "  \n\t ", "one", "one", "Two words", "two WORDS", f"{prose(3, 80)} {passage}",
        f"{passage} {prose(4, 90)}", "x" * 70, "x" * 64, "x" * 64 + "y", "ab cd ef gh " * 40, prose(5, 3000), "ünïcode é " * 30,
    ]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", ["b", "a", None][i % 3], None) for i, t in enumerate(odd_texts())]
    return spark.createDataFrame(rows + [rows[0]], SCHEMA)


@pytest.fixture(scope="module")
def folder(spark, docs, tmp_path_factory):
    """The documents as a table of a data folder, with clashing extra columns."""
    path = str(tmp_path_factory.mktemp("corpus"))
    extra = {c: F.lit("x") for c in ("row", "group", "size", "key", "node", "digit", "slice")}
    docs.limit(len(odd_texts())).withColumns(extra).write.parquet(f"{path}/documents.parquet")
    docs.selectExpr("doc_id", "1 AS quality", "CAST(doc_id % 2 AS int) AS toxic").write.parquet(f"{path}/labels.parquet")
    return path


def test_exact_duplicates(spark, folder):
    groups = defaultdict(list)
    for i, text in enumerate(odd_texts()):
        groups[text or ""].append(i)
    for r in exact_dedup.exact_duplicates(spark, folder).collect():
        text = odd_texts()[r.doc_id] or ""
        own = groups[text]
        digest = hashlib.sha256(text.encode()).hexdigest()
        assert tuple(r) == (r.doc_id, max(own), len(own), r.doc_id == max(own), digest)


def test_exact_duplicates_keep_one_of_repeated_rows(docs):
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert Counter(r.text or "" for r in kept.collect()) == Counter({t or "" for t in odd_texts()})


def linked(texts):
    """(size of the shingle set, smallest index linked with it) of each text, by comparing all."""
    sets = []
    for text in texts:
        words = WORDS.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(sets)))
    for a, x in enumerate(sets):
        for b, y in enumerate(sets[:a]):
            if x and y and 100 * len(x & y) >= 75 * len(x | y) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    return {i: (len(s), root[i]) for i, s in enumerate(sets)}


def near_groups(spark, folder):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in near_dedup.near_duplicates(spark, folder).collect()}


def test_near_duplicates(spark, folder):
    assert near_groups(spark, folder) == linked(odd_texts())


def test_near_duplicates_in_a_large_family(spark, tmp_path):
    """Variants of one text, about as similar as asked, some linked with others and some with none."""
    r = np.random.default_rng(7)
    base, texts = prose(6, 120).split(), odd_texts()
    for i in range(260):
        words = list(base)
        for at in r.choice(len(words), 2 + i % 6, replace=False):
            words[at] = f"new{r.integers(3)}"
        texts.append(" ".join(words))
    rows = [(i, t, "en", "a", None) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    expected = linked(texts)
    assert 20 < len({root for _, root in list(expected.values())[len(odd_texts()) :]}) < 240
    assert near_groups(spark, str(tmp_path)) == expected


def test_substring_duplicates(spark, folder):
    seen = {}
    got = {r.doc_id: r for r in substring_dedup.substring_duplicates(spark, folder).collect()}
    for i, text in enumerate(odd_texts()):
        words = WORDS.findall(text or "")
        gone = set()
        for k in range(len(words) - 49):
            if seen.setdefault(tuple(words[k : k + 50]), i) < i:
                gone.update(range(k, k + 50))
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        assert tuple(got[i]) == (i, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest())


def test_quality_measures(spark, folder):
    for r in quality.quality_verdicts(spark, folder).collect():
        text = odd_texts()[r.doc_id] or ""
        words = WORDS.findall(text)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeats = {k + d for k, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for d in range(3)}
        lines = [line for line in text.split("\n") if WORDS.search(line)]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(repeats))
        assert r.n_dup_lines == len(lines) - len(set(lines))
        assert r.base_failed == (len(words) < 50 or 100 * len(repeats) > 50 * len(words))
        assert not (r.base_failed and r.kept)


def test_rule_accuracies_are_recovered():
    r = np.random.default_rng(0)
    good = r.random(20_000) < 0.7
    right = r.random((20_000, len(quality.RULES))) < 0.85
    votes = np.where(right == good[:, None], 1, -1)
    model = quality.fit_accuracies([(list(v), n) for v, n in Counter(map(tuple, votes.tolist())).items()])
    assert abs(model["prior"][0] - 0.7) < 0.03
    assert all(abs(a - 0.85) < 0.04 for a in model["on_good"] + model["on_bad"])


def test_texts_full_of_symbols_are_rejected(spark):
    """Made-up texts, few of them, whose only fault is that symbols are mixed in."""
    words = [f"{a}{b}" for a in ("stone", "river", "cloud", "meadow") for b in ("let", "side", "like", "ward", "s", "born")]
    r = np.random.default_rng(1)
    rows = []
    for i in range(60):
        text = r.choice(words, 120).tolist()
        if i % 10 == 0:
            text = [w + "$#&"[len(w) % 3] * 3 for w in text]
        rows.append((i, " ".join(text) + ".", "en", "a", 0))
    docs = spark.createDataFrame(rows, SCHEMA)
    assert {r.doc_id for r in quality.drop_low_quality(docs).collect()} == {i for i in range(60) if i % 10}


def test_word_families_count_as_toxic(spark):
    """Made-up words: toxic texts use several forms of one stem, none of them often."""
    r = np.random.default_rng(2)
    letters = np.array(list("abcdefghij"))
    word = lambda: "".join(r.choice(letters, 6))
    rows, toxic = [], []
    for i in range(900):
        text = [word() for _ in range(60)]
        toxic.append((i, int(i % 6 == 0)))
        if toxic[-1][1]:
            text[10:40:6] = ["zorg" + word() for _ in range(5)]
        rows.append((i, " ".join(text), "en", "a", 0))
    docs = spark.createDataFrame(rows, SCHEMA)
    model = toxicity.fit(docs, spark.createDataFrame(toxic, "doc_id long, toxic int"))
    unseen = [s for s in toxicity.score(docs, model).collect() if zlib.crc32(str(s.doc_id).encode()) % 3 == 1]
    right = [(s.score >= toxicity.THRESHOLD) == (s.doc_id % 6 == 0) for s in unseen]
    assert len(right) > 200 and sum(right) >= 0.97 * len(right)


def test_mix_meets_its_targets(spark):
    rows = [(i, "w " * (i % 37 + 1), "en", "abc"[min(2, i % 7)], 0) for i in range(3000)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, SCHEMA), ["doc_id", "source"]).collect()
    assert len(mixed) == 3000 and max(r.copies for r in mixed) <= 2
    taken, target = Counter(), {}
    for r in mixed:
        taken[r.row.source] += r.copies * r["size"]
        target[r.row.source] = r.target
    assert abs(sum(target.values()) - 1.5 * sum(r["size"] for r in mixed)) < 1
    assert all(abs(taken[s] - t) <= 1 for s, t in target.items())


def test_packing_places_every_token_once(spark, folder):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(default_tokenizer())
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.packed_documents(spark, folder).collect():
        pieces[r.doc_id].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
        ids = tokenizer.encode(odd_texts()[r.doc_id] or "", add_special_tokens=False).ids + [0]
        assert r.doc_tokens == len(ids)
        assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start : r.start + r.length], "<u4").tobytes())
    assert len(pieces) == len(odd_texts())
    for runs in (*pieces.values(), *sequences.values()):
        end = 0
        for start, length in sorted(runs):
            assert start == end
            end += length
    assert max(sum(length for _, length in s) for s in sequences.values()) <= 1024


def test_special_tokens_in_a_text_keep_their_id():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(default_tokenizer())
    for text in ("<|endoftext|>", "a <|endoftext|> b", "a<|endoftext|><|endoftext|>  \n\n\n b", "<|endoftext|", "   <|endoftext|>\n"):
        ids = encoder(default_tokenizer()).ids(text)
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_patterns_use_each_length_as_often_as_asked():
    length, demand = np.arange(1, 33), np.arange(40, 8, -1) * 50
    used = cutting_stock.pack_histogram(length, demand, 32)
    assert (sum(pattern * times for pattern, times in used) == demand).all()
    assert sum(times for _, times in used) <= 1.01 * (length * demand).sum() / 32 + 2


def test_toxic_words_are_learned(spark):
    rows = [(i, f"{prose(i, 40)} {'vile$$$' if i % 4 == 0 else ''} {prose(-i % 97, 9)}", "en", "a", 0) for i in range(900)]
    docs = spark.createDataFrame([*rows, (None, None, None, None, None)], SCHEMA)
    labels = docs.selectExpr("doc_id", "CAST(doc_id % 4 = 0 AS int) AS toxic")
    scores = toxicity.score(docs, toxicity.fit(docs, labels)).filter("doc_id IS NOT NULL").collect()
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 4 == 0) for r in scores]) > 0.97


def test_address_parts_of_many_zeros():
    text = f"{'0' * 5000}.1.1.1 and 1.{'0' * 5000}.0300.1"
    assert personal_data.pattern_spans(text) == [(0, 1, 5006)]


def test_personal_data_spans():
    find = lambda text: [(personal_data.KINDS[k], text[s:e]) for s, k, e in personal_data.pattern_spans(text)]
    text = "a.b@c.de, 10.0.0.1 4111 1111 1111 1111 +1 (212) 555-0171; 999.1.1.1 4111111111111112 x@y"
    assert find(text) == [("email", "a.b@c.de"), ("ip", "10.0.0.1"), ("phone", "+1 (212) 555-0171")]
    assert find("pay 4111-1111-1111-1111 now") == [("card", "4111-1111-1111-1111")]
    spelled = "write to jane at example dot org today"
    added = personal_data.added_spans(spelled, [], personal_data.train_field())
    assert [spelled[s:e] for s, _, e in added] == ["jane at example dot org"]


def added_texts(text):
    plain = personal_data.pattern_spans(text)
    return [text[s:e] for s, _, e in personal_data.added_spans(text, plain, personal_data.train_field())]


def test_personal_data_in_long_lists():
    numbers = [f"(212) 555-{i:04}" for i in range(400)]  # made up for this test
    assert added_texts("\n".join(f"Ann {n}" for n in numbers)) == numbers
    assert added_texts("room 5 write to us jane at example dot org") == ["jane at example dot org"]


@pytest.mark.parametrize(
    "address",  # made up for this test
    [
        "jane dot doe at example dot co dot uk",
        "jane dot doe at mail dot example dot org",
        "jane [dot] doe [at] mail [dot] example [dot] co [dot] uk",
        "jane [ dot ] doe [ at ] mail [ dot ] example [ dot ] org",
    ],
)
def test_long_written_out_addresses(address):
    assert added_texts(f"write to {address} today") == [address]


@pytest.mark.parametrize("gap", [" ", "  ", "\t", "\n", " \n\t "])
def test_written_out_addresses_with_any_space_between_words(gap):
    address = gap.join("jane at example dot org".split())  # made up for this test
    assert added_texts(gap.join(["cell"] * 60 + [address] + ["cell"] * 60)) == [address]
    spaced = gap.join("jane [ at ] example [ dot ] org".split())
    assert added_texts(gap.join(["call", "me", spaced, "now"])) == [spaced]


def test_rows_of_numbers_and_dates_are_no_personal_data():
    numbers = "\n".join("\t".join(str(100 + i * k * 7919 % 900) for i in range(1, 13)) for k in range(1, 50))
    dates = " ".join(f"2021-0{1 + i % 9}-1{i * 7 % 10}" for i in range(200))
    assert added_texts(numbers) == added_texts(dates) == []


def test_main_text_of_a_page():
    page = (
        "<html><body><nav><ul><li><a href='/'>Home</a></li></ul></nav><div class='cookie-notice'><p>We use cookies</p></div>"
        "<article><h1>A &amp; B</h1><p>First  <b>bold</b>\n text.</p><script>x</script><p>Second.</p></article>"
        "<section class='comments'><p>Nice post</p></section><footer>&copy; us</footer></body></html>"
    )
    assert html_text.page_texts([page, ""], html_text.train_labeller()) == ["A & B\nFirst bold text.\nSecond.", ""]


def test_pipeline_and_empty_tables(spark, folder, docs):
    assert corpus_pipeline.run(spark, folder).count() > 0
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0


def test_scratch_drops_only_its_own_tables(spark):
    scratch = Scratch(spark, "test")
    table = scratch.save(spark.range(3), "a")
    scratch.drop("b")
    assert table.count() == 3


def test_every_text_of_a_reshuffled_table_is_kept(spark):
    """Rows dealt out anew each time the plan runs keep one row for each text."""
    texts = [f"{'shared start ' * 9}{i % 300}" for i in range(900)] + ["only once"]
    rows = spark.createDataFrame([(i % 850, t, "en", None, i % 2) for i, t in enumerate(texts)], SCHEMA)
    kept = exact_dedup.drop_exact_duplicates(rows.union(rows.limit(50)).repartition(7))
    assert Counter(r.text for r in kept.collect()) == Counter(set(texts))


def test_large_tables_of_numbers_take_little_time():
    """All spans of such a table would be 20 for each of its 100,000 cells."""
    cells = [f"{i * 7919 % 100_000 / 100:.2f}" if i % 2 else str(i * 104_729 % 99_991) for i in range(100_000)]
    text = "\n".join("\t".join(cells[i : i + 8]) for i in range(0, len(cells), 8))
    field = personal_data.train_field()
    started = time.process_time()
    found = personal_data.added_spans(text, [], field)
    assert time.process_time() - started < 20 and len(found) < 10


def test_candidates_are_single_words_and_possible_entities():
    tokens = "call (212) 555-0171 or 17 18 19 jane at example now".split()  # made up for this test
    spans, active = personal_data.candidate_spans(tokens, 0, len(tokens))
    assert {" ".join(tokens[i:j]) for i, j in spans if j - i > 1} == {"(212) 555-0171", "jane at", "at example", "jane at example"}
    assert len(spans) == len(tokens) + 4
    assert spans == sorted(spans, key=lambda s: (s[1], s[0]))
    for (i, j), row in zip(spans, active):
        assert (row == personal_data.span_features(tokens, i, j)).all()
