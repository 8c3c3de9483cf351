import random
from collections import Counter

from tallyhouse.analytics.queries import customer_name_clusters
from tests.support import assert_same_rows, sql, write_lake


def within_one_edit(a, b):
    if abs(len(a) - len(b)) > 1:
        return False
    prefix_len = next(
        (i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
    )
    return (
        a[prefix_len + 1 :] in (b[prefix_len:], b[prefix_len + 1 :])
        or a[prefix_len:] == b[prefix_len + 1 :]
    )


def brute_force_clusters(data_dir):
    customers = sql(
        data_dir, "SELECT cus_id, customer FROM stored_customers ORDER BY cus_id"
    )
    names = {
        cus_id: (name or "").lower().replace("ς", "σ").replace(" ", "")
        for cus_id, name in customers
    }
    cluster_by_id = {}
    for root_id in names:
        queue = [] if root_id in cluster_by_id else [root_id]
        cluster_by_id.setdefault(root_id, root_id)
        for cus_id in queue:
            for other_id, name in names.items():
                is_match = (
                    name and names[cus_id] and within_one_edit(names[cus_id], name)
                )
                if is_match and other_id not in cluster_by_id:
                    cluster_by_id[other_id] = root_id
                    queue.append(other_id)
    cluster_sizes = Counter(cluster_by_id.values())
    return [
        (cus_id, cluster, cluster_sizes[cluster])
        for cus_id, cluster in cluster_by_id.items()
    ]


def test_clusters_match_brute_force_reference(spark, data_dir):
    expected = brute_force_clusters(data_dir)
    assert_same_rows(customer_name_clusters(spark, data_dir), expected)


def test_clustering_handles_many_similar_names_and_long_common_prefixes(
    spark, tmp_path
):
    rng = random.Random(1)
    names = ["".join(rng.choices("abé😀", k=rng.randint(4, 7))) for _ in range(400)]
    long_name = "".join(rng.choices("xyz", k=100_000))
    names += [
        long_name,
        long_name + "q",
        long_name[:-1] + "qq",
        long_name[:-50] + "qq" + long_name[-50:],
        "ab",
        "ba",
    ]
    names += ["ΟΔΟΣ ΟΔΟΣ ΟΔΟΣ", "ΟΔΟΣΟΔΟΣΟΔΟΣ"]
    lake_dir = write_lake(
        tmp_path,
        stored_customers=[(cus_id, name, None) for cus_id, name in enumerate(names)],
    )
    assert_same_rows(
        customer_name_clusters(spark, lake_dir), brute_force_clusters(lake_dir)
    )
