"""How near duplicates avoid comparing all members of a large family. The texts and sets are made up."""

import numpy as np

from dayloom.llm.families import family_links
from dayloom.llm.near_dedup import CELL_BITS, differing_bits, order_cells, signatures, sketch
from dayloom.llm.scratch import Scratch


def test_sketches_of_sets_of_alike_size_never_count_too_many_differences():
    r = np.random.default_rng(3)
    for n, m, changed in ((3, 3, 1), (150, 150, 30), (150, 190, 60), (1000, 1300, 200)):
        tokens = r.integers(0, 1 << 63, n + m, np.int64).view(np.uint64)
        a, b = tokens[:n], np.concatenate([tokens[changed:n], tokens[n : m + changed]])
        apart = len(np.setxor1d(a, b))
        assert 0.5 * apart < differing_bits(sketch(a), sketch(b)) <= apart
        assert differing_bits(sketch(a), sketch(a)) == 0


def test_members_far_from_the_centre_meet_only_those_they_can_resemble(spark, scratch_dir):
    """400 members lack 30 of 140 shingles and have 30 of their own; only the last two share these."""
    r = np.random.default_rng(5)
    sets = []
    for i in range(400):
        own = 1000 * min(i + 1, 399) + np.arange(30)
        lacking = r.choice(140, 30, replace=False) if i < 399 else np.setdiff1d(np.arange(140), sets[-1])
        sets.append(np.concatenate([np.setdiff1d(np.arange(140), lacking), own]))
    sets[-1] = sets[-1][:-1]
    rows = [(i, i, 0, s.tolist()) for i, s in enumerate(sets)]
    scratch = Scratch(spark, "test-families")
    members = spark.createDataFrame(rows, "node long, root long, family long, shingles array<long>")
    links, found = family_links(members, 75, scratch)
    assert [sorted(x) for x in links.collect()] == [[398, 399]]
    assert found.count() == 400
    # All pairs together share about 500,000 differences.
    assert spark.read.parquet(scratch.path("shared-differences")).count() < 400


def test_a_passage_that_unlike_texts_quote_is_not_indexed():
    r = np.random.default_rng(11)
    passage, *own = (r.integers(0, 1 << 63, n, np.int64).view(np.uint64) for n in (60, *[200] * 30))
    texts = [np.sort(np.concatenate([passage, tokens])) for tokens in own]
    counts = np.bincount((np.concatenate(texts) >> np.uint64(64 - CELL_BITS)).astype(np.int64), minlength=1 << CELL_BITS)
    full = np.flatnonzero(counts > 16)
    places = order_cells(full, counts[full], 10_000)
    for tokens in texts:
        single, pairs = signatures(tokens, places)
        assert len(single) == 66 and not len(pairs)
        assert not np.isin(single, passage).any()
