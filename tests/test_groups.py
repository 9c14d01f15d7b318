"""Groups over shared values against a plain model. All rows are made up."""

import random

from eventlens.operators.groups import groups_by_shared_value


def test_groups_equal_a_walk_over_shared_values(spark):
    rng = random.Random(5)
    pairs = [(hour, rng.randrange(60), f"ip{rng.randrange(45)}") for hour in (1, 2) for _ in range(60)]
    pairs += [(3, key, f"ip{key + step}") for key in range(40) for step in (0, 1)]  # one long chain
    pairs += [(4, key, "hot") for key in range(500)] + [(4, 900, "own")]
    expected = {}
    for hour in (1, 2, 3, 4):
        left = {(k, v) for h, k, v in pairs if h == hour}
        while left:
            keys, values = {min(left)[0]}, set()
            while True:
                near = {(k, v) for k, v in left if k in keys or v in values}
                if not near:
                    break
                left -= near
                keys |= {k for k, _ in near}
                values |= {v for _, v in near}
            expected.update({(hour, k): (min(keys), len(keys), len(values)) for k in keys})
    found = groups_by_shared_value(spark.createDataFrame(pairs * 2, "hour int, key long, ip string"), ["hour"], "key", "ip").collect()
    assert len(found) == len(expected)
    assert {(r.hour, r.key): (r.group_id, r.group_keys, r.group_shared) for r in found} == expected


def test_no_pairs_give_no_groups(spark):
    assert groups_by_shared_value(spark.createDataFrame([], "hour int, key long, ip string"), ["hour"], "key", "ip").collect() == []
