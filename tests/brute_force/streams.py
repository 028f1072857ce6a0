"""Compute each streaming job's expected final state by replaying the topic message by message."""

from collections import Counter

from tests.brute_force import values
from tests.brute_force.matches import Matches, ProfilePool
from tests.brute_force.reports import most_common
from tests.brute_force.tables import group_by, select_columns
from tests.brute_force.values import STORED_COLUMNS


class Streams(Matches):
    def ingest_profile_stream(self):
        return [
            select_columns(row, "student_id", *STORED_COLUMNS)
            for row in self.final_store.values()
        ]

    def parse_profile_messages(self):
        return [
            select_columns(row, "msg_offset", "student_id", *STORED_COLUMNS)
            for row in self.valid
        ]

    def message_dead_letters(self):
        invalid = [
            row for row in self.messages if not values.parse_payload(row["msg_value"])
        ]
        for deliveries in group_by(invalid, lambda row: row["msg_offset"]).values():
            payload = deliveries[0]["msg_value"]
            fields = values.parse_strict_json(payload)
            if not values.trim(payload):
                reason = "empty"
            elif not isinstance(fields, dict):
                reason = "malformed"
            else:
                reason = "no_id" if fields.get("id") is None else "bad_id"
            yield *select_columns(
                deliveries[0], "msg_offset", "sent_at", "msg_key"
            ), reason, len(deliveries)

    def stream_drop_resends(self):
        for duplicates in group_by(self.valid, lambda row: row["msg_value"]).values():
            yield select_columns(
                duplicates[0], "msg_offset", "sent_at", "student_id", "updated_at"
            )

    def stream_hourly_traffic(self):
        senders = {row["msg_offset"]: row["student_id"] for row in self.valid}
        sent_at = {row["msg_offset"]: row["sent_at"] for row in self.messages}
        offsets_by_hour = group_by(
            sent_at,
            lambda offset: sent_at[offset].replace(minute=0, second=0, microsecond=0),
        )
        for hour, offsets in offsets_by_hour.items():
            counts = Counter(senders[offset] for offset in offsets if offset in senders)
            top_student = next(iter(most_common(counts, 1)), None)
            yield hour, len(offsets), len(offsets) - counts.total(), len(
                counts
            ), top_student, counts[top_student]

    def stream_stale_updates(self):
        latest_dates = {key: row["updated_at"] for key, row in self.students.items()}
        for row in self.valid_once:
            offset, key, updated_at = select_columns(
                row, "msg_offset", "student_id", "updated_at"
            )
            if updated_at and latest_dates.get(key) and updated_at < latest_dates[key]:
                yield offset, key, updated_at, latest_dates[key], (
                    latest_dates[key] - updated_at
                ).days
            elif updated_at:
                latest_dates[key] = updated_at

    def stream_token_supply(self):
        initial_index = ProfilePool(self.students).holders
        final_index = ProfilePool(self.final_store).holders
        for token in {*initial_index, *final_index}:
            old_ids = set(initial_index[token])
            new_ids = set(final_index[token])
            yield token, len(old_ids), len(new_ids), len(new_ids - old_ids), len(
                old_ids - new_ids
            )

    def stream_request_matches(self):
        for key, (status, pairs) in self.answers.items():
            best_score = pairs[0].scores[2] if pairs else None
            yield *key, status, [pair.student for pair in pairs], best_score

    def stream_profile_alerts(self):
        pool = ProfilePool({row["msg_offset"]: row for row in self.valid})
        for key, requirement in self.opportunities.items():
            matches = [
                (pool.profiles[pair.student], pair)
                for pair in sorted(pool.eligible(requirement))
            ]
            matches_since_posting = [
                item
                for item in matches
                if requirement["posted_at"] <= item[0]["sent_at"]
            ]
            for (row, pair), *_ in group_by(
                matches_since_posting, lambda item: item[0]["student_id"]
            ).values():
                first_match = select_columns(row, "student_id", "msg_offset", "sent_at")
                yield key, *first_match, pair.similarity, pair.scores[2]

    def stream_live_shortlists(self):
        return self.shortlists_among(self.final_store)
