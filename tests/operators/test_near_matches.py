import itertools
import random
from os.path import commonprefix

from ledgerlens.operators.near_matches import most_frequent_near_match


def within_one_edit(left: str, right: str) -> bool:
    prefix_length = len(commonprefix([left, right]))
    left = left[prefix_length:]
    right = right[prefix_length:]
    return left[1:] == right[1:] or left[1:] == right or left == right[1:]


def test_matches_brute_force_pairwise_comparison(spark, make_frame):
    rng = random.Random(6)
    words = [
        "".join(w)
        for size in range(1, 6)
        for w in itertools.product("aé🎁", repeat=size)
    ]
    rows = [
        (group, word, rng.randrange(1, 6))
        for group in "xy"
        for word in rng.sample(words, 70)
    ]
    rows.append(("x", "long" * 250_000, 1))
    counts = make_frame(spark, rows, "country string, city string, n long")
    matched = most_frequent_near_match(counts, ["country"], "city", "n").collect()
    assert len(matched) == len(rows)
    for row in matched:
        candidates = [
            (-count, word) for group, word, count in rows if group == row.country
        ]
        near_matches = [
            candidate
            for candidate in candidates
            if within_one_edit(row.city, candidate[1])
        ]
        assert (-row.match_count, row.match) == min(near_matches)


def test_matching_scales_to_very_long_similar_strings(spark, make_frame):
    common = "é" * 150_000 + "town"
    rare = "é" * 150_000 + "twn"
    counts = make_frame(spark, [(common, 9), (rare, 1)], "city string, n long")
    matched = most_frequent_near_match(counts, [], "city", "n").collect()
    assert [(row.match == common, row.match_count) for row in matched] == [
        (True, 9)
    ] * 2
