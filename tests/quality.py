"""Quality checks for approximate and ML queries, measured against the brute-force reference model.

Each check takes the reference model and the query's rows, and returns its quality metric, if any.
"""

from collections import Counter, defaultdict
from statistics import fmean

from tests.brute_force import values
from tests.brute_force.matches import ProfilePool, flatten_shortlists
from tests.brute_force.reports import normalize_email, most_common
from tests.brute_force.tables import group_by
from tests.comparing import assert_same_rows


def _recall(actual, expected):
    recall = len(set(actual) & set(expected)) / len(expected) if expected else 1
    assert recall >= 0.95
    return recall


def _assert_valid_subset(rows, expected_rows):
    """Assert no false positives or duplicates, no missed identical sets, and recall >= 95%."""
    expected = {row[:2]: row for row in expected_rows}
    actual_keys = {tuple(row[:2]) for row in rows}
    assert_same_rows(rows, [expected[key] for key in actual_keys if key in expected])
    assert all(
        key in actual_keys
        for key, row in expected.items()
        if 1.0 in [v for v in row if type(v) is float]
    )
    return _recall(actual_keys, expected)


def _assert_valid_ranking(rows, get_pairs, sort_key, get_scores):
    """Assert that the returned students are valid candidates with correct ranks and scores."""
    expected = []
    for key, group in group_by(rows, lambda row: row.opportunity_id).items():
        student_ids = {row.student_id for row in group}
        pairs = sorted(
            (pair for pair in get_pairs(key) if pair.student in student_ids),
            key=sort_key,
        )
        expected += [
            (key, pair.student, rank, *get_scores(pair))
            for rank, pair in enumerate(pairs, 1)
        ]
    assert_same_rows(rows, expected)


def match_opportunities_approx(model, rows):
    _assert_valid_ranking(
        rows, model.eligible.get, lambda p: (p.merit(), p.student), lambda p: p.scores
    )
    assert all(row.match_rank <= 10 for row in rows)
    expected = [row[:2] for row in model.match_opportunities() if row[3] >= 0.5]
    return _recall([tuple(row[:2]) for row in rows], expected)


def nearest_candidates_approx(model, rows):
    similar = {
        key: model.pool.similar(posting, 0)
        for key, posting in model.opportunities.items()
    }
    _assert_valid_ranking(
        rows,
        similar.get,
        lambda p: (-p.similarity, p.student),
        lambda p: [p.similarity],
    )
    assert all(row.candidate_rank <= 500 for row in rows)
    expected = [
        (key, p.student)
        for key, rank, p in flatten_shortlists(similar)
        if rank <= 500 and p.similarity >= 0.5
    ]
    return _recall([tuple(row[:2]) for row in rows], expected)


def similar_pairs_approx(model, rows):
    similar = {
        key: model.pool.similar(posting, 0.7)
        for key, posting in model.opportunities.items()
    }
    return _assert_valid_subset(
        rows,
        [
            (key, p.student, p.shared, p.similarity)
            for key, _, p in flatten_shortlists(similar)
        ],
    )


def near_duplicate_profiles_approx(model, rows):
    emails = {key: normalize_email(row) for key, row in model.students.items()}
    expected = [
        (
            key,
            p.student,
            p.similarity,
            emails[key] is not None and emails[key] == emails[p.student],
        )
        for key, _, p in flatten_shortlists(model.peers)
        if key < p.student and p.similarity >= 0.9
    ]
    return _assert_valid_subset(rows, expected)


def hash_table_recall(model, rows):
    similarities = [
        p.similarity
        for posting in model.opportunities.values()
        for p in model.pool.similar(posting, 0.5)
    ]
    rows = sorted(rows)
    assert [row[:2] for row in rows] == [(k, len(similarities)) for k in (1, 3, 5, 10)]
    pair_counts = [
        similarities.count(1),
        *[row.found_pairs for row in rows],
        len(similarities),
    ]
    assert pair_counts == sorted(pair_counts)
    for row, tolerance in zip(rows, (1, 1, 0.2, 0.05)):
        if not similarities:
            assert row.recall is None and row.expected_recall is None
            continue
        expected_recall = fmean(
            1 - (1 - similarity) ** row.hash_tables for similarity in similarities
        )
        assert_same_rows(
            [row[3:]], [(row.found_pairs / len(similarities), expected_recall)]
        )
        assert abs(row.recall - expected_recall) <= tolerance
    return [row.recall for row in rows]


def profile_signatures(model, rows):
    token_sets = {key: tokens for key, tokens in model.pool.sets.items() if tokens}
    assert_same_rows(
        [row[:2] for row in rows],
        [(key, len(tokens)) for key, tokens in token_sets.items()],
    )
    signatures = {row.student_id: row.signature for row in rows}
    assert all(
        len(signature) == 10 and None not in signature
        for signature in signatures.values()
    )
    errors = []
    for key in token_sets:
        for pair in model.pool.similar(model.students[key], 0.5):
            sig_a, sig_b = signatures[key], signatures[pair.student]
            if token_sets[key] >= token_sets[pair.student]:
                assert all(hash_a <= hash_b for hash_a, hash_b in zip(sig_a, sig_b))
            if key != pair.student:
                errors.append(
                    abs(
                        sum(a == b for a, b in zip(sig_a, sig_b)) / 10 - pair.similarity
                    )
                )
    assert fmean(errors or [0]) <= 0.25
    return fmean(errors or [0])


def stream_index_upkeep(model, rows):
    final_pool = ProfilePool(model.final_store)
    assert_same_rows(
        [row[:5] for row in rows],
        [
            (
                key,
                sorted(final_pool.sets[key]),
                final_pool.gpas[key],
                row["studying_hours"],
                offset,
            )
            for key, row in model.final_store.items()
            for offset in [row.get("msg_offset")]
            if final_pool.sets[key]
        ],
    )
    assert all(len(row.signature) == 10 and None not in row.signature for row in rows)


def minimum_percentiles_approx(model, rows):
    samples_by_group = {
        (major, measure): samples
        for major, (_, *measure_samples) in model.measures.items()
        for measure, samples in zip(("gpa", "studying_hours"), measure_samples)
        if samples
    }
    expected = [
        (*key, p, len(samples))
        for key, samples in samples_by_group.items()
        for p in (10, 25, 50, 75, 90)
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    for major, measure, percentile, count, estimate in rows:
        samples = samples_by_group[major, measure]
        assert estimate in samples
        assert (
            100 * sum(sample < estimate for sample in samples)
            <= (percentile + 1) * count
        )
        assert (
            100 * sum(sample <= estimate for sample in samples)
            >= (percentile - 1) * count
        )


def predict_major(model, rows):
    """Check accuracy against a baseline where each token votes for its most common major."""
    majors = {
        key: values.normal(row["major"]) or None for key, row in model.students.items()
    }
    test_ids = [key for key, major in majors.items() if major and key % 5 == 0]
    train_ids = [key for key, major in majors.items() if major and key % 5]
    expected = [
        (key, major, bool(major) and key % 5 == 0) for key, major in majors.items()
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    predicted = {row.student_id: row.predicted_major for row in rows}
    assert set(predicted.values()) <= ({majors[key] for key in train_ids} or {None})
    features = {
        key: frozenset(
            token for token in tokens if token.startswith(("skill:", "course:"))
        )
        for key, tokens in model.pool.sets.items()
    }
    assert len({(features[key], predicted[key]) for key in majors}) == len(
        set(features.values())
    )
    if not test_ids or not train_ids:
        return None
    major_counts_by_token = defaultdict(Counter)
    for key in train_ids:
        for token in features[key]:
            major_counts_by_token[token][majors[key]] += 1
    top_major = {
        token: most_common(counts, 1)[0]
        for token, counts in major_counts_by_token.items()
    }
    major_counts = Counter(map(majors.get, train_ids))

    def predict_baseline(key):
        votes = Counter(
            top_major[token] for token in features[key] if token in top_major
        )
        return most_common(votes or major_counts, 1)[0]

    accuracy = fmean(predicted[key] == majors[key] for key in test_ids)
    baseline_accuracy = fmean(predict_baseline(key) == majors[key] for key in test_ids)
    assert accuracy >= baseline_accuracy - 0.1
    return accuracy, baseline_accuracy


def profile_clusters(model, rows):
    """Require at least half the squared-error reduction of grouping by the top 19 majors."""
    token_sets = {
        key: frozenset(tokens) for key, tokens in model.pool.sets.items() if tokens
    }
    cluster_ids = {row.student_id: row.cluster_id for row in rows}
    sizes = Counter(cluster_ids.values())
    assert_same_rows(
        rows, [(key, cluster_ids[key], sizes[cluster_ids[key]]) for key in token_sets]
    )
    assert set(sizes) <= set(range(20))
    assert len({(token_sets[key], cluster_ids[key]) for key in token_sets}) == len(
        set(token_sets.values())
    )

    def compute_sse(get_group):
        total = 0
        for keys in group_by(token_sets, get_group).values():
            counts = Counter(
                token for key in keys for token in token_sets[key]
            ).values()
            total += sum(count - count * count / len(keys) for count in counts)
        return total

    majors = {key: values.normal(model.students[key]["major"]) for key in token_sets}
    top_majors = most_common(Counter(filter(None, majors.values())), 19)
    total_sse = compute_sse(lambda key: 0)
    reduction = total_sse - compute_sse(cluster_ids.get)
    baseline_reduction = total_sse - compute_sse(
        lambda key: majors[key] in top_majors and majors[key]
    )
    assert reduction >= baseline_reduction / 2 - 1e-9
    return reduction, baseline_reduction


def suggest_skills(model, rows):
    """Check the hit rate against a baseline that suggests the major's most common skills."""
    skills = {
        key: model.skills(key) for key, tokens in model.pool.sets.items() if tokens
    }
    held_out = {
        key: tokens.pop()
        for key, tokens in skills.items()
        if key % 5 == 0 and len(tokens) >= 3
    }
    assert_same_rows(
        [row[:2] for row in rows], [(key, held_out.get(key)) for key in skills]
    )
    train_skills = set().union(*skills.values())
    suggestions_by_student = {row.student_id: row.suggestions for row in rows}
    for key, suggestions in suggestions_by_student.items():
        assert len(set(suggestions)) == len(suggestions) <= 5
        assert all(
            skill in train_skills and skill not in skills[key] for skill in suggestions
        )
    if not held_out:
        return None
    majors = {key: values.normal(model.students[key]["major"]) for key in skills}
    popular_skills = {
        major: most_common(
            Counter(skill for key in keys for skill in skills[key]), None
        )
        for major, keys in group_by(skills, majors.get).items()
    }

    def suggest_baseline(key):
        return [
            skill for skill in popular_skills[majors[key]] if skill not in skills[key]
        ][:5]

    hit_rate = fmean(
        skill in suggestions_by_student[key] for key, skill in held_out.items()
    )
    baseline_hit_rate = fmean(
        skill in suggest_baseline(key) for key, skill in held_out.items()
    )
    assert hit_rate >= baseline_hit_rate - 0.1
    return hit_rate, baseline_hit_rate


CHECKS = {
    "match_from_saved_index": match_opportunities_approx,
    "match_opportunities_approx": match_opportunities_approx,
    "nearest_candidates_approx": nearest_candidates_approx,
    "similar_pairs_approx": similar_pairs_approx,
    "near_duplicate_profiles_approx": near_duplicate_profiles_approx,
    "hash_table_recall": hash_table_recall,
    "profile_signatures": profile_signatures,
    "stream_index_upkeep": stream_index_upkeep,
    "minimum_percentiles_approx": minimum_percentiles_approx,
    "predict_major": predict_major,
    "profile_clusters": profile_clusters,
    "suggest_skills": suggest_skills,
}
