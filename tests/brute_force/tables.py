"""Input tables and brute-force, row-by-row reference implementations of their queries."""

from collections import defaultdict
from functools import cached_property

import pyarrow.parquet as pq

from tests.brute_force import values
from tests.brute_force.values import REQUIREMENT_COLUMNS, STORED_COLUMNS

EXPORTED_COLUMNS = (
    "full_name email gender address birth_date".split() + STORED_COLUMNS[2:]
)


def select_columns(row, *columns):
    return tuple(row[name] for name in columns)


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def get_changed_columns(old, new):
    return [name for name in STORED_COLUMNS if old[name] != new[name]]


class Tables:
    def __init__(self, data_dir):
        def read_table(name):
            return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()

        self.export = read_table("cv_export")
        self.progress = read_table("publish_progress")
        self.students = {row["student_id"]: row for row in read_table("students")}
        self.opportunities = {
            row["opportunity_id"]: row for row in read_table("opportunities")
        }
        self.requests = read_table("json_requests")
        self.uploads = read_table("uploads")
        self.messages = sorted(
            read_table("profile_messages"), key=lambda row: row["msg_offset"]
        )

    @cached_property
    def cleaned(self):
        """Parsed export rows with a valid id, sorted by id and line number."""
        rows = [
            {
                name: values.EXPORT_PARSERS.get(name, lambda text: text or None)(cell)
                for name, cell in row.items()
            }
            | {"line_no": row["line_no"]}
            for row in self.export
        ]
        valid_rows = [
            row | {"student_id": row["id"]} for row in rows if row["id"] is not None
        ]
        return sorted(valid_rows, key=lambda row: (row["id"], row["line_no"]))

    @cached_property
    def mark(self):
        watermarks = [
            values.parse_integer(row["last_sent_id"], 64) for row in self.progress
        ]
        return max(
            (watermark for watermark in watermarks if watermark is not None), default=0
        )

    def batches(self, watermark):
        unsent = [row for row in self.cleaned if row["id"] > watermark]
        return [unsent[start : start + 500] for start in range(0, len(unsent), 500)]

    @cached_property
    def valid(self):
        """Valid messages with their parsed profiles, in offset order, including redeliveries."""
        parsed = [
            (message, values.parse_payload(message["msg_value"]))
            for message in self.messages
        ]
        return [message | profile for message, profile in parsed if profile]

    @cached_property
    def valid_once(self):
        return list({message["msg_offset"]: message for message in self.valid}.values())

    @cached_property
    def final_store(self):
        return self.students | {
            message["student_id"]: message for message in self.valid
        }

    @cached_property
    def channels(self):
        """Requirements from JSON requests and uploads, keyed by (channel, id)."""
        json_requests = {
            ("json_request", row["request_id"]): row | values.json_request(row["body"])
            for row in self.requests
        }
        return json_requests | {
            ("upload", row["upload_id"]): row | values.resolve_upload(row)
            for row in self.uploads
        }

    def of_channel(self, name):
        return {
            key: row for (channel, key), row in self.channels.items() if channel == name
        }

    def clean_profile_export(self):
        return [
            select_columns(row, "line_no", "id", *EXPORTED_COLUMNS)
            for row in self.cleaned
        ]

    def export_field_quality(self):
        for name, parser in (values.EXPORT_PARSERS | {"gpa": values.gpa}).items():
            populated = [row for row in self.export if row[name]]
            invalid = [row["line_no"] for row in populated if parser(row[name]) is None]
            missing = len(self.export) - len(populated)
            yield name, missing, len(invalid), len(populated) - len(invalid), min(
                invalid, default=None
            )

    def publish_batch_marks(self):
        ids = [[row["id"] for row in batch] for batch in self.batches(0)]
        for batch_no, (batch, next_batch) in enumerate(zip(ids, [*ids[1:], [None]]), 1):
            id_spans_batches = next_batch[0] == batch[-1]
            counts = len(batch), len(set(batch))
            yield batch_no, *counts, batch[0], batch[-1], id_spans_batches, 20 * (
                batch_no - 1
            )

    def export_store_reconciliation(self):
        exported = group_by(self.cleaned, lambda row: row["id"])
        for key in {*exported, *self.students}:
            rows = exported.get(key, [])
            stored = self.students.get(key)
            changed_columns = (
                get_changed_columns(stored, rows[-1]) if rows and stored else []
            )
            state = "changed" if changed_columns else "same"
            state = "store_only" if not rows else "export_only" if not stored else state
            skipped_by_watermark = (
                state in ("changed", "export_only") and key <= self.mark
            )
            yield key, state, changed_columns, len(rows), skipped_by_watermark

    def merge_profile_changes(self):
        for key, messages in group_by(
            self.valid_once, lambda row: row["student_id"]
        ).items():
            changed_columns = (
                get_changed_columns(self.students[key], messages[-1])
                if key in self.students
                else []
            )
            action = (
                "updated"
                if changed_columns
                else "unchanged" if key in self.students else "inserted"
            )
            yield key, action, changed_columns, messages[-1]["msg_offset"], len(
                messages
            )

    def profile_version_history(self):
        for key, messages in group_by(
            self.valid_once, lambda row: row["student_id"]
        ).items():
            runs = []
            for message in messages:
                if not runs or get_changed_columns(runs[-1][0], message):
                    runs.append([])
                runs[-1].append(message)
            for version, run in enumerate(runs, 1):
                end_offset = (
                    runs[version][0]["msg_offset"] if version < len(runs) else None
                )
                metadata = run[0]["msg_offset"], end_offset, run[0]["sent_at"], len(run)
                yield key, version, *metadata, *select_columns(run[0], *STORED_COLUMNS)

    @staticmethod
    def loaded(row):
        return (
            str(row["student_id"]),
            *select_columns(row, "full_name", "email", "major"),
            values.gpa(row["gpa"]),
            *select_columns(row, "skills", "courses", "training", "studying_hours"),
        )

    def load_profiles(self):
        return [self.loaded(row) for row in self.students.values()]

    def profile_tokens(self):
        for key, row in self.students.items():
            yield key, sorted(set(values.tokens(row))), len(set(values.tokens(row)))

    def hashed_profile_features(self):
        for key, tokens, token_count in self.profile_tokens():
            feature_indices = sorted(set(map(values.slot, tokens)))
            yield key, feature_indices, token_count, len(feature_indices)

    def opportunity_tokens(self):
        for key, row in self.opportunities.items():
            tokens = values.tokens(row)
            threshold = 0.7 if row["min_similarity"] is None else row["min_similarity"]
            yield key, tokens, len(tokens), len(set(tokens)), threshold, values.status(
                row
            )

    def parse_json_requests(self):
        rows = self.of_channel("json_request").values()
        return [
            select_columns(row, "request_id", "status", *REQUIREMENT_COLUMNS)
            for row in rows
        ]

    def parse_form_fields(self):
        for upload in self.uploads:
            form = values.parse_form(upload)
            yield upload["upload_id"], *select_columns(
                form, *REQUIREMENT_COLUMNS
            ), values.status(form) != "no_input"

    def extract_upload_text(self):
        return [
            (upload["upload_id"], *values.extract_file_text(upload))
            for upload in self.uploads
        ]

    def _inferred(self, *columns):
        for upload in self.uploads:
            status, text = values.extract_file_text(upload)
            if status == "read" and not upload["file_name"].lower().endswith(".json"):
                yield upload["upload_id"], *select_columns(
                    values.infer_requirements(text), *columns
                )

    def infer_requirement_lists(self):
        return self._inferred("skills", "courses")

    def infer_requirement_fields(self):
        return self._inferred("major", "min_gpa", "studying_hours", "training")

    def form_document_conflicts(self):
        def normalize_populated_fields(fields):
            normalized = {
                name: set(map(values.normal, fields[name]))
                for name in ("skills", "courses")
            }
            normalized = fields | normalized | {"major": values.normal(fields["major"])}
            return {
                name: value for name, value in normalized.items() if value or value == 0
            }

        for upload in self.uploads:
            if values.resolve_upload(upload)["origin"] == "form":
                form = normalize_populated_fields(values.parse_form(upload))
                document = normalize_populated_fields(
                    values.infer_requirements(values.extract_file_text(upload)[1])
                )
                dropped = sorted(document.keys() - form.keys())
                changed = sorted(
                    n for n in document.keys() & form.keys() if document[n] != form[n]
                )
                if dropped or changed:
                    yield upload["upload_id"], dropped, changed

    def resolve_upload_requests(self):
        rows = self.of_channel("upload").values()
        return [
            select_columns(row, "upload_id", "origin", "status", *REQUIREMENT_COLUMNS)
            for row in rows
        ]

    def repeated_requests(self):
        def get_dedup_key(item):
            row = item[1]
            threshold = 0.7 if row["min_similarity"] is None else row["min_similarity"]
            return (
                tuple(sorted(values.tokens(row))),
                row["min_gpa"],
                row["studying_hours"],
                threshold,
            )

        opportunities = {
            ("opportunity", key): row | {"received_at": row["posted_at"]}
            for key, row in self.opportunities.items()
        }
        valid_requests = [
            item
            for item in (opportunities | self.channels).items()
            if values.tokens(item[1])
        ]
        for group in group_by(valid_requests, get_dedup_key).values():
            earliest_key = min((row["received_at"], key) for key, row in group)[1]
            yield from ((*key, *earliest_key, len(group)) for key, _ in group)
