"""Reference matching that scores each requirement against every student sharing a token with it."""

import math
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cached_property
from itertools import chain
from typing import NamedTuple

from tests.brute_force import values
from tests.brute_force.tables import Tables, group_by, select_columns

EXAMPLE_REQUIREMENT = {
    "skills": ["teamwork", "database design"],
    "courses": [],
    "major": "computer science",
    "training": 1,
    "min_gpa": 2.5,
    "studying_hours": 90,
    "min_similarity": 0.15,
    "status": "ok",
}


class ScoredPair(NamedTuple):
    student: object
    shared: int
    union: int
    total: int

    @property
    def similarity(self):
        return self.shared / self.union

    @property
    def scores(self):
        ratio = self.shared / self.total
        return self.similarity, ratio, 0.7 * self.similarity + 0.3 * ratio

    def merit(self, weight=70):
        """Return a sort key that orders by weighted score, then similarity, both descending."""
        similarity = Fraction(self.shared, self.union)
        ratio = Fraction(self.shared, self.total)
        return -weight * similarity - (100 - weight) * ratio, -similarity


def get_min_similarity(requirement):
    return (
        0.7 if requirement["min_similarity"] is None else requirement["min_similarity"]
    )


def meets_minimum(value, minimum):
    return minimum is None or (value is not None and value >= minimum)


class ProfilePool:
    """Profiles with an inverted token index. Profile keys can be of any sortable type."""

    def __init__(self, profiles):
        self.profiles = profiles
        self.sets = {key: set(values.tokens(row)) for key, row in profiles.items()}
        self.gpas = {key: values.gpa(row.get("gpa")) for key, row in profiles.items()}
        self.holders = defaultdict(list)
        for key, tokens in self.sets.items():
            for token in tokens:
                self.holders[token].append(key)

    def similar(self, requirement, threshold=None):
        """Return the pairs that meet the similarity threshold, most similar first."""
        threshold = get_min_similarity(requirement) if threshold is None else threshold
        tokens = values.tokens(requirement)
        size = len(set(tokens))
        shared_counts = Counter(
            chain.from_iterable(self.holders[token] for token in set(tokens))
        )
        pairs = [
            ScoredPair(key, count, size + len(self.sets[key]) - count, len(tokens))
            for key, count in shared_counts.items()
            if count / size >= threshold
            and count / (size + len(self.sets[key]) - count) >= threshold
        ]
        return sorted(pairs, key=lambda pair: (-pair.similarity, pair.student))

    def has_gpa(self, requirement, pair):
        return meets_minimum(self.gpas[pair.student], requirement["min_gpa"])

    def has_hours(self, requirement, pair):
        return meets_minimum(
            self.profiles[pair.student]["studying_hours"], requirement["studying_hours"]
        )

    def passing(self, requirement, pairs):
        return [
            pair
            for pair in pairs
            if 2 * pair.shared >= pair.total
            and self.has_gpa(requirement, pair)
            and self.has_hours(requirement, pair)
        ]

    def eligible(self, requirement, threshold=None):
        return self.passing(requirement, self.similar(requirement, threshold))

    def best(self, requirement, pairs, weight=70):
        eligible_pairs = self.passing(requirement, pairs)
        return sorted(
            eligible_pairs, key=lambda pair: (pair.merit(weight), pair.student)
        )[:10]

    def shortlist(self, requirement, weight=70):
        return self.best(requirement, self.similar(requirement)[:500], weight)


def flatten_shortlists(shortlists):
    """Flatten shortlists into (requirement key, rank, pair) tuples."""
    return [
        (key, rank, pair)
        for key, pairs in shortlists.items()
        for rank, pair in enumerate(pairs, 1)
    ]


class Matches(Tables):
    @cached_property
    def pool(self):
        return ProfilePool(self.students)

    @cached_property
    def lists(self):
        return {
            key: self.pool.shortlist(row) for key, row in self.opportunities.items()
        }

    @cached_property
    def eligible(self):
        return {key: self.pool.eligible(row) for key, row in self.opportunities.items()}

    @cached_property
    def answers(self):
        """The outcome and shortlist of each request, keyed by (channel, id)."""
        return {key: self.answer(row) for key, row in self.channels.items()}

    def answer(self, requirement):
        pairs = self.pool.shortlist(requirement)
        outcome = "matched" if pairs else "no_match"
        return (
            outcome if requirement["status"] == "ok" else requirement["status"]
        ), pairs

    def shortlists_among(self, profiles):
        pool = ProfilePool(profiles)
        shortlists = {
            key: pool.shortlist(row) for key, row in self.opportunities.items()
        }
        return [
            (key, pair.student, rank, *pair.scores)
            for key, rank, pair in flatten_shortlists(shortlists)
        ]

    def match_opportunities(self):
        return [
            (key, pair.student, rank, *pair.scores)
            for key, rank, pair in flatten_shortlists(self.lists)
        ]

    def match_one_opportunity(self):
        for rank, pair in enumerate(self.pool.shortlist(EXAMPLE_REQUIREMENT), 1):
            yield rank, *self.loaded(self.students[pair.student]), *pair.scores

    def answer_rows(self, key, extra_fields, status, pairs):
        if not pairs:
            yield key, 0, *extra_fields, status, None, None, None, None, None
        for rank, pair in enumerate(pairs, 1):
            contact_fields = [
                text or ""
                for text in select_columns(
                    self.students[pair.student], "full_name", "email"
                )
            ]
            yield key, rank, *extra_fields, status, pair.student, *contact_fields, pair.similarity, pair.scores[
                2
            ]

    def match_json_requests(self):
        for key in self.of_channel("json_request"):
            yield from self.answer_rows(key, (), *self.answers["json_request", key])

    def match_uploaded_files(self):
        for key, row in self.of_channel("upload").items():
            yield from self.answer_rows(
                key, [row["origin"]], *self.answers["upload", key]
            )

    def eligible_pairs(self):
        for key, _, pair in flatten_shortlists(self.eligible):
            yield key, pair.student, pair.shared, pair.total, *pair.scores

    def match_responses(self):
        for key, rank, pair in flatten_shortlists(self.lists):
            row = self.students[pair.student]
            name, *text_fields, gpa, skills, courses, training, hours = self.loaded(row)
            array_fields = [
                [item for item in items or [] if item is not None]
                for items in (skills, courses)
            ]
            text_fields = [text or "" for text in text_fields]
            yield key, rank, name, *text_fields, gpa or 0.0, *array_fields, training, hours, pair.similarity

    def match_cards(self):
        for key, pairs in self.lists.items():
            if not pairs and values.tokens(self.opportunities[key]):
                yield key, 0, 0, *[None] * 7
            for rank, pair in enumerate(pairs, 1):
                row = self.students[pair.student]
                pct_tenths = math.floor(
                    Fraction(1000 * pair.shared, pair.union) + Fraction(1, 2)
                )
                text_fields = (
                    f"{rank}. {row['full_name'] or ''}",
                    row["email"] or "",
                    row["major"] or "-",
                )
                numeric_fields = [
                    "-" if n is None else str(n)
                    for n in select_columns(row, "training", "studying_hours")
                ]
                gpa = self.pool.gpas[pair.student] or 0.0
                yield key, rank, len(
                    pairs
                ), *text_fields, gpa, *numeric_fields, f"{pct_tenths / 10:.1f}%"

    def match_explanations(self):
        for key, rank, pair in flatten_shortlists(self.lists):
            requirement = self.opportunities[key]
            student_tokens = self.pool.sets[pair.student]
            required_tokens = set(values.tokens(requirement))
            student_values = (
                self.pool.gpas[pair.student],
                self.students[pair.student]["studying_hours"],
            )
            minimums = select_columns(requirement, "min_gpa", "studying_hours")
            margins = [
                None if minimum is None else value - minimum
                for value, minimum in zip(student_values, minimums)
            ]
            token_groups = map(
                sorted,
                (
                    required_tokens & student_tokens,
                    required_tokens - student_tokens,
                    student_tokens - required_tokens,
                ),
            )
            yield key, pair.student, rank, pair.similarity, *token_groups, *margins

    def match_without_cap(self):
        for key, requirement in self.opportunities.items():
            candidates = self.pool.similar(requirement)
            for rank, pair in enumerate(self.pool.best(requirement, candidates), 1):
                yield key, pair.student, rank, *pair.scores, pair not in candidates[
                    :500
                ]

    def opportunities_for_student(self):
        for student, matches in group_by(
            flatten_shortlists(self.eligible), lambda item: item[2].student
        ).items():
            top_matches = sorted(matches, key=lambda item: (item[2].merit(), item[0]))[
                :10
            ]
            for rank, (key, _, pair) in enumerate(top_matches, 1):
                yield student, key, rank, *pair.scores, len(matches)

    def shortlist_changes(self):
        old, new = (
            {row[:2]: (row[2], row[5]) for row in rows}
            for rows in (
                self.match_opportunities(),
                self.shortlists_among(self.final_store),
            )
        )
        for key in {*old, *new}:
            (old_rank, old_score), (new_rank, new_score) = (
                snapshot.get(key, (None, None)) for snapshot in (old, new)
            )
            if old_rank != new_rank:
                change_type = (
                    "entered"
                    if key not in old
                    else "left" if key not in new else "moved"
                )
                yield *key, change_type, old_rank, new_rank, old_score, new_score

    def match_as_of_posting(self):
        versions = {(key, -math.inf): row for key, row in self.students.items()}
        versions |= {
            select_columns(row, "student_id", "msg_offset"): row for row in self.valid
        }
        pool = ProfilePool(versions)
        latest_offsets = dict.fromkeys(self.students, -math.inf)
        pending = sorted(self.valid, key=lambda row: row["sent_at"], reverse=True)
        for key, requirement in sorted(
            self.opportunities.items(), key=lambda item: item[1]["posted_at"]
        ):
            while pending and pending[-1]["sent_at"] <= requirement["posted_at"]:
                student, offset = select_columns(
                    pending.pop(), "student_id", "msg_offset"
                )
                latest_offsets[student] = max(
                    offset, latest_offsets.get(student, offset)
                )
            candidates = [
                p
                for p in pool.similar(requirement)
                if latest_offsets.get(p.student[0]) == p.student[1]
            ]
            for rank, pair in enumerate(pool.best(requirement, candidates[:500]), 1):
                student, offset = pair.student
                yield key, student, rank, *pair.scores, (
                    None if offset == -math.inf else offset
                )

    def stable_placement(self):
        filled_opportunities = set()
        placed_students = set()
        sorted_matches = sorted(
            flatten_shortlists(self.lists),
            key=lambda item: (item[2].merit(), item[0], item[2].student),
        )
        for key, rank, pair in sorted_matches:
            if key not in filled_opportunities and pair.student not in placed_students:
                filled_opportunities.add(key)
                placed_students.add(pair.student)
                yield key, pair.student, rank, pair.similarity, pair.scores[2]
