"""Reference implementations of the reports on matching rules, tokens and duplicates."""

import datetime
from collections import Counter, defaultdict
from functools import cached_property
from itertools import combinations
from statistics import fmean

from tests.brute_force import values
from tests.brute_force.matches import (
    Matches,
    ProfilePool,
    get_min_similarity,
    flatten_shortlists,
)
from tests.brute_force.tables import group_by


def most_common(counts, limit):
    return sorted(counts, key=lambda item: (-counts[item], item))[:limit]


def connected_components(nodes, edges):
    """Yield each connected component as a sorted list of nodes."""
    neighbours = defaultdict(list)
    for src, dst in edges:
        neighbours[src].append(dst)
        neighbours[dst].append(src)
    visited = set()
    for node in nodes:
        component, stack = [], [node]
        while stack:
            current = stack.pop()
            if current not in visited:
                visited.add(current)
                component.append(current)
                stack += neighbours[current]
        if component:
            yield sorted(component)


def jaccard(left, right):
    return len(left & right) / len(left | right) if left or right else 0


def normalize_email(row):
    return values.trim(row["email"]).lower() if "@" in (row["email"] or "") else None


class Reports(Matches):
    def skills(self, student):
        return sorted(
            token for token in self.pool.sets[student] if token.startswith("skill:")
        )

    @cached_property
    def peers(self):
        return {
            key: [pair for pair in self.pool.similar(row, 0.7) if pair.student != key]
            for key, row in self.students.items()
        }

    def match_funnel(self):
        for key, requirement in self.opportunities.items():
            stages = [self.pool.similar(requirement)]
            stages.append(stages[-1][:500])
            stages.append(
                [pair for pair in stages[-1] if self.pool.has_gpa(requirement, pair)]
            )
            stages.append(
                [pair for pair in stages[-1] if self.pool.has_hours(requirement, pair)]
            )
            stages.append(self.pool.passing(requirement, stages[-1]))
            stage_names = "similarity", "similarity", "gpa", "hours", "ratio"
            first_empty_stage = next(
                (name for name, pairs in zip(stage_names, stages) if not pairs), None
            )
            counts = [*map(len, stages), min(10, len(stages[-1]))]
            yield key, *counts, (
                first_empty_stage if values.tokens(requirement) else "no_tokens"
            )

    def student_exposure(self):
        eligible_counts = Counter(
            pair.student for _, _, pair in flatten_shortlists(self.eligible)
        )
        shortlisted = group_by(
            flatten_shortlists(self.lists), lambda item: item[2].student
        )
        for key in self.students:
            ranks = [rank for _, rank, _ in shortlisted[key]]
            best_score = max(
                (pair.scores[2] for _, _, pair in shortlisted[key]), default=None
            )
            yield key, eligible_counts[key], len(ranks), ranks.count(1), min(
                ranks, default=None
            ), best_score

    def missing_token_gains(self):
        gains = defaultdict(Counter)
        for key, requirement in self.opportunities.items():
            eligible_students = {pair.student for pair in self.eligible[key]}
            required_tokens = {
                token
                for token in values.tokens(requirement)
                if token.startswith(("skill:", "course:"))
            }
            candidates = self.pool.similar(
                requirement, get_min_similarity(requirement) / 2
            )
            improved_pairs = [
                pair._replace(shared=pair.shared + 1) for pair in candidates
            ]
            for pair in self.pool.passing(requirement, improved_pairs):
                if (
                    pair.student not in eligible_students
                    and pair.similarity >= get_min_similarity(requirement)
                ):
                    gains[pair.student].update(
                        required_tokens - self.pool.sets[pair.student]
                    )
        for student, counts in gains.items():
            for rank, token in enumerate(most_common(counts, 3), 1):
                yield student, rank, token, counts[token]

    def blocking_tokens(self):
        for key, requirement in self.opportunities.items():
            required_tokens, blocked_counts = values.tokens(requirement), Counter()
            for pair in set(self.pool.similar(requirement, 0)) - set(
                self.eligible[key]
            ):
                if not (
                    self.pool.has_gpa(requirement, pair)
                    and self.pool.has_hours(requirement, pair)
                ):
                    continue
                student_tokens = self.pool.sets[pair.student]
                for token in set(required_tokens) - student_tokens:
                    remaining_tokens = [
                        other for other in required_tokens if other != token
                    ]
                    is_similar = jaccard(
                        set(remaining_tokens), student_tokens
                    ) >= get_min_similarity(requirement)
                    if is_similar and 2 * pair.shared >= len(remaining_tokens):
                        blocked_counts[token] += 1
            for rank, token in enumerate(most_common(blocked_counts, 3), 1):
                yield key, rank, token, blocked_counts[token]

    def misspelled_tokens(self):
        def get_deletion_variants(token):
            kind, text = token.split(":", 1)
            digits = "".join(filter("0123456789".__contains__, text))
            positions = range(len(text) + 1) if len(text) >= 5 else ()
            return {(kind, digits, text[:pos] + text[pos + 1 :]) for pos in positions}

        counts = Counter(
            token for tokens in self.pool.sets.values() for token in tokens
        )
        frequent_variants = {
            token: get_deletion_variants(token)
            for token, count in counts.items()
            if count >= 10
        }
        for token, count in counts.items():
            variants = get_deletion_variants(token)
            candidates = {
                other: counts[other]
                for other in frequent_variants
                if variants & frequent_variants[other]
            }
            for correction in most_common(candidates, 1):
                if counts[correction] >= 10 * count:
                    yield token, count, correction, counts[correction]

    def similarity_threshold_sweep(self):
        candidate_lists = [
            self.pool.eligible(requirement, 0.3)
            for requirement in self.opportunities.values()
        ]
        for pct in range(30, 101, 10):
            eligible_lists = [
                [p.student for p in pairs if 100 * p.shared >= pct * p.union]
                for pairs in candidate_lists
            ]
            sizes = [len(students) for students in eligible_lists]
            student_count = len(set().union(*eligible_lists))
            yield pct, sum(sizes), sum(n > 0 for n in sizes), sum(
                n >= 10 for n in sizes
            ), student_count

    def score_weight_sweep(self):
        candidates = {
            key: self.pool.similar(requirement)[:500]
            for key, requirement in self.opportunities.items()
        }
        for pct in (0, 30, 50, 70, 100):
            comparisons = [
                (
                    baseline,
                    self.pool.best(self.opportunities[key], candidates[key], pct),
                )
                for key, baseline in self.lists.items()
                if baseline
            ]
            yield (
                pct,
                sum(len(new) for _, new in comparisons),
                sum(len(set(old) & set(new)) for old, new in comparisons),
                sum(set(old) != set(new) for old, new in comparisons),
                sum(old[0] != new[0] for old, new in comparisons),
            )

    def request_outcomes_daily(self):
        by_day_and_channel = group_by(
            self.answers, lambda key: (self.channels[key]["received_at"].date(), key[0])
        )
        for group_key, keys in by_day_and_channel.items():
            by_status = group_by(
                map(self.answers.get, keys), lambda response: response[0]
            )
            for status, responses in by_status.items():
                match_count = sum(len(pairs) for _, pairs in responses)
                yield *group_key, status, len(responses), match_count, len(
                    responses
                ) / len(keys)

    def token_vocabulary(self):
        spelling_counts = defaultdict(Counter)
        for row in self.students.values():
            for token, text in set(values.spellings(row)):
                spelling_counts[token][text] += 1
        tokens_per_slot = Counter(map(values.slot, spelling_counts))
        for token, counts in spelling_counts.items():
            slot = values.slot(token)
            student_count = len(self.pool.holders[token])
            spelling_stats = len(counts), *most_common(counts, 1)
            yield token, token.split(":")[
                0
            ], student_count, *spelling_stats, slot, tokens_per_slot[slot]

    def token_supply_demand(self):
        supply = Counter(
            token for tokens in self.pool.sets.values() for token in tokens
        )
        demand = Counter(
            token
            for row in self.opportunities.values()
            for token in set(values.tokens(row))
        )
        for kind, tokens in group_by(
            {*supply, *demand}, lambda token: token.split(":")[0]
        ).items():
            ratios = {
                token: supply[token] / demand[token]
                for token in tokens
                if demand[token]
            }
            by_scarcity = sorted(
                ratios, key=lambda token: (ratios[token], -demand[token], token)
            )
            ranks = {token: rank for rank, token in enumerate(by_scarcity, 1)}
            for token in tokens:
                yield token, kind, supply[token], demand[token], ratios.get(
                    token
                ), ranks.get(token)

    @cached_property
    def measures(self):
        """The student IDs, non-null GPAs and non-null study hours of each major."""
        majors = group_by(
            self.students, lambda key: values.normal(self.students[key]["major"])
        )
        return {
            major: (
                keys,
                [gpa for gpa in map(self.pool.gpas.get, keys) if gpa is not None],
                [
                    h
                    for key in keys
                    if (h := self.students[key]["studying_hours"]) is not None
                ],
            )
            for major, keys in majors.items()
        }

    def major_summary(self):
        for major, (keys, gpas, hours) in self.measures.items():
            with_skills = list(filter(self.skills, keys))
            missing_counts = [
                len(keys) - len(present) for present in (gpas, hours, with_skills)
            ]
            means = [fmean(present) if present else None for present in (gpas, hours)]
            skill_counts = Counter(skill for key in keys for skill in self.skills(key))
            yield major, len(keys), *missing_counts, *means, most_common(
                skill_counts, 5
            )

    def frequent_skill_sets(self):
        def meets_min_support(student_ids):
            return len(student_ids) >= 10 and 1000 * len(student_ids) >= len(
                self.students
            )

        def extend_itemset(itemset, student_ids):
            if len(itemset) > 1:
                yield itemset, len(itemset), len(student_ids), len(student_ids) / len(
                    self.students
                )
            if len(itemset) < 4:
                extensions = [
                    (s, key)
                    for key in student_ids
                    for s in skills[key]
                    if not itemset or s > itemset[-1]
                ]
                for skill, occurrences in group_by(
                    extensions, lambda item: item[0]
                ).items():
                    if meets_min_support(occurrences):
                        yield from extend_itemset(
                            [*itemset, skill], [key for _, key in occurrences]
                        )

        skills = {key: self.skills(key) for key in self.students}
        return extend_itemset([], list(self.students))

    def similar_students(self):
        for key, rank, pair in flatten_shortlists(
            {key: pairs[:10] for key, pairs in self.peers.items()}
        ):
            yield key, pair.student, rank, pair.shared, pair.similarity

    def duplicate_profile_groups(self):
        edges = []
        for email, keys in group_by(
            self.students, lambda key: normalize_email(self.students[key])
        ).items():
            edges += [(keys[0], key) for key in keys if email]
        by_name = group_by(
            self.students, lambda key: values.normal(self.students[key]["full_name"])
        )
        for keys in (keys for name, keys in by_name.items() if name):
            edges += [
                (left, right)
                for left, right in combinations(keys, 2)
                if jaccard(self.pool.sets[left], self.pool.sets[right]) >= 0.7
            ]
        for group in connected_components(self.students, edges):
            canonical_id = max(
                group,
                key=lambda key: (
                    self.students[key]["updated_at"] or datetime.date.min,
                    key,
                ),
            )
            yield from ((key, group[0], len(group), canonical_id) for key in group)

    def opportunity_families(self):
        pool = ProfilePool(self.opportunities)
        neighbours = {
            key: [
                pair.student for pair in pool.similar(row, 0.8) if pair.student != key
            ]
            for key, row in self.opportunities.items()
        }
        for group in connected_components(
            neighbours,
            [(key, other) for key in neighbours for other in neighbours[key]],
        ):
            first_posted_at = min(self.opportunities[key]["posted_at"] for key in group)
            yield from (
                (key, group[0], len(group), first_posted_at, len(neighbours[key]))
                for key in group
            )
