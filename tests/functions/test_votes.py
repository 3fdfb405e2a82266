import numpy as np
import pytest

from pagesieve.functions.votes import VoteTable


@pytest.mark.parametrize("n_languages", [1, 8, 70])
def test_vote_counts_match_brute_force_despite_hash_collisions(n_languages):
    rng = np.random.default_rng(n_languages)
    codes = np.append(rng.integers(0, 2**62, 20_000), [-1, 0])
    profiles = [
        rng.choice(codes[:10_000], 3000, replace=False) for _ in range(n_languages)
    ]
    table = VoteTable(
        np.concatenate(profiles), np.arange(n_languages).repeat(3000), n_languages
    )

    rows = [rng.choice(codes, size) for size in (0, 1, 500, 0)] + [codes]
    votes = table.count(np.concatenate(rows), np.array([len(row) for row in rows]))
    assert votes.tolist() == [
        [np.isin(row, profile).sum() for profile in profiles] for row in rows
    ]
