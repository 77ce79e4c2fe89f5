"""Pure Python reference implementations over dictionaries keyed by (user, game) or (game, game)."""

import math
from collections import defaultdict
from decimal import ROUND_HALF_EVEN, Decimal
from itertools import permutations


def half_even(value, places=4):
    return float(
        Decimal(repr(value)).quantize(Decimal(1).scaleb(-places), ROUND_HALF_EVEN)
    )


def group_values(values):
    groups = defaultdict(dict)
    for (group_key, item_key), value in values.items():
        groups[group_key][item_key] = value
    return groups


def g_statistic(n_common, n_first, n_second, n_total):
    table = [
        [n_common, n_first - n_common],
        [n_second - n_common, n_total - n_first - n_second + n_common],
    ]
    return 2 * sum(
        count
        * math.log(count * n_total / (sum(row) * (table[0][column] + table[1][column])))
        for row in table
        for column, count in enumerate(row)
        if count
    )


def compute_similarities(ratings, measure):
    ratings_by_game = group_values(
        {(game, user): pref for (user, game), pref in ratings.items()}
    )
    n_users = len(group_values(ratings))
    similarities = {}
    for pair in permutations(ratings_by_game, 2):
        x, y = (ratings_by_game[game] for game in pair)
        common_users = x.keys() & y.keys()
        norm_product = math.hypot(*x.values()) * math.hypot(*y.values())
        if not common_users or (measure == "cosine" and not norm_product):
            continue
        if measure == "cooccurrence":
            similarities[pair] = len(common_users) / math.sqrt(len(x) * len(y))
        elif measure == "cosine":
            similarities[pair] = (
                sum(x[user] * y[user] for user in common_users) / norm_product
            )
        elif measure == "euclidean":
            similarities[pair] = len(common_users) / (
                1 + math.hypot(*(x[user] - y[user] for user in common_users))
            )
        else:
            similarities[pair] = 1 - 1 / (
                1 + g_statistic(len(common_users), len(x), len(y), n_users)
            )
    return similarities


def top_per_group(values, limit_fn, places=None):
    """Return the top ``limit_fn(n)`` values from each group of size n, breaking ties by the smaller ID."""
    top_values = {}
    for group_key, group in group_values(values).items():
        sort_values = {
            key: value if places is None else half_even(value, places)
            for key, value in group.items()
        }
        for _, item_key in sorted((-value, key) for key, value in sort_values.items())[
            : limit_fn(len(group))
        ]:
            top_values[group_key, item_key] = group[item_key]
    return top_values


def top_k_per_group(values, k, places=None):
    return top_per_group(values, lambda size: k, places)


def compute_scores(ratings, similarities, term_fn=lambda value: value):
    neighbours = group_values(similarities)
    scores = defaultdict(float)
    for (user, game), pref in ratings.items():
        for neighbour, similarity in neighbours[game].items():
            scores[user, neighbour] += term_fn(pref * similarity)
    return dict(scores)


def filter_unseen(scores, ratings):
    return {pair: value for pair, value in scores.items() if pair not in ratings}


def recommend_top_half(ratings, similarities, exclude_seen=False):
    scores = {
        pair: half_even(value)
        for pair, value in compute_scores(ratings, similarities, half_even).items()
    }
    return top_per_group(
        filter_unseen(scores, ratings) if exclude_seen else scores,
        lambda size: size // 2,
    )
