"""Find the first message that made a student eligible for an already posted opportunity."""

from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    floor,
    log2,
    min_by,
    struct,
)

from fitrank.operators.balanced_join import balanced_join, get_broadcast_limit
from fitrank.operators.census import Census
from fitrank.operators.gathering import gathered
from fitrank.operators.ordered import min_after, with_running_aggregates
from fitrank.operators.set_join import max_probe_bytes
from fitrank.plans.asks import (
    distinct_asks,
    prepare,
    expand_to_requirements,
    join_ask_results,
)
from fitrank.plans.matching import eligible
from fitrank.plans.messages import deduplicate_by_offset, parse_messages
from fitrank.plans.profiles import MATCHING_FIELDS, matchable_profiles
from fitrank.plans.scoring import MatchRules
from fitrank.workspace import materialize, materialize_with_metrics

PAIR_KEY = ["opportunity_id", "student_id"]
MATCH_COLUMNS = ["msg_offset", "sent_at", "similarity", "final_score"]

# For asks with up to this many reposts, each repost is compared with every matching message.
FEW_REPOSTS = 100

# Partitioning by student pays off once broad asks may produce this many alerts per message.
ALERTS_PER_MESSAGE = 4

# Broadcast size of one repost row.
REPOST_BYTES = 72


class AlertFinder:
    """Finds alerts for opportunities that are prepared once and reused across message batches.

    A broad ask matches a sizable share of all students, so its alerts can far outnumber the
    messages. Such asks are broadcast, so their alerts are aggregated in the task that finds them.
    """

    def __init__(self, opportunities: DataFrame, rules: MatchRules = MatchRules()):
        self.rules = rules
        self.posts = materialize(prepare(opportunities, rules))
        asks = distinct_asks(
            self.posts,
            first_posted_at=F.min("posted_at"),
            first_id=F.min("opportunity_id"),
        )
        self.asks, metrics = materialize_with_metrics(
            asks, copies=F.max("copies"), posts=F.sum("copies")
        )
        self.most_reposts = metrics["copies"] or 0
        self.post_count = metrics["posts"] or 0
        reposted = self.asks.filter("copies > 1").select("ask_id")
        posts = self.posts.select("ask_id", "opportunity_id", "posted_at")
        self.reposts = materialize(join_ask_results(posts, reposted, "inner"))

    def first_fits(self, messages: DataFrame) -> DataFrame:
        """Return the matching message with the lowest offset for each opportunity and student."""
        profiles = matchable_profiles(
            parse_messages(messages, MATCHING_FIELDS), "msg_offset", "sent_at"
        )
        profiles, metrics = materialize_with_metrics(profiles, rows=count("*"))
        census = Census(profiles)
        is_broad = self._broad_asks(census, metrics["rows"])
        if is_broad is None:
            return self._by_shuffling(self.asks, profiles, census)

        colocated, skewed = gathered(profiles, "student_id", metrics["rows"])
        broad_asks, narrow_asks = (
            materialize(self.asks.filter(predicate))
            for predicate in (is_broad, ~is_broad)
        )
        matches = self._fits(
            broad_asks, deduplicate_by_offset(colocated), census, placed=True
        )
        reposts = self.reposts.join(
            broadcast(broad_asks.select("ask_id")), "ask_id", "semi"
        )
        alert_dfs = [self._by_comparing(matches, reposts)]
        if skewed is not None:
            alert_dfs.append(
                self._by_shuffling(
                    broad_asks, materialize(deduplicate_by_offset(skewed)), census
                )
            )
        if not narrow_asks.isEmpty():
            alert_dfs.append(self._by_shuffling(narrow_asks, profiles, census))
        return reduce(DataFrame.unionByName, alert_dfs)

    def _broad_asks(self, census: Census, messages: int) -> Column | None:
        """Return a filter for the asks most worth broadcasting, or None if they have few alerts."""
        alert_threshold = ALERTS_PER_MESSAGE * messages
        if census.most_holders() * self.post_count <= alert_threshold:
            return None
        estimated_alerts = census.reach() * col("copies")
        size_bytes = max_probe_bytes(self.asks) + REPOST_BYTES * col("copies")
        # Alerts per byte are bucketed on a log scale, so at most a few hundred rows are collected.
        gain = floor(8 * log2(estimated_alerts / size_bytes))
        by_gain = self.asks.groupBy(gain.alias("gain"))
        buckets = by_gain.agg(
            F.sum(size_bytes).alias("bytes"), F.sum(estimated_alerts).alias("alerts")
        ).collect()
        buckets.sort(reverse=True)
        limit = get_broadcast_limit(self.asks.sparkSession)
        cumulative_bytes = accumulate(bucket.bytes for bucket in buckets)
        selected = [
            bucket for bucket, total in zip(buckets, cumulative_bytes) if total <= limit
        ]
        return (
            gain >= selected[-1].gain
            if sum(bucket.alerts for bucket in selected) > alert_threshold
            else None
        )

    def _fits(
        self, asks: DataFrame, profiles: DataFrame, census: Census, placed: bool = False
    ) -> DataFrame:
        matches = eligible(
            asks, profiles, self.rules, census, "first_posted_at <= sent_at", placed
        )
        return matches.select(
            "ask_id", "copies", "first_id", "student_id", *MATCH_COLUMNS
        )

    def _by_shuffling(
        self, asks: DataFrame, profiles: DataFrame, census: Census
    ) -> DataFrame:
        """Find the first matches when messages are not partitioned by student."""
        has_few_reposts = col("copies") <= FEW_REPOSTS
        alerts = self._by_comparing(
            self._fits(asks.filter(has_few_reposts), profiles, census), self.reposts
        )
        if self.most_reposts <= FEW_REPOSTS or asks.filter(~has_few_reposts).isEmpty():
            return alerts
        matches = materialize(
            deduplicate_by_offset(
                self._fits(asks.filter(~has_few_reposts), profiles, census)
            )
        )
        return alerts.unionByName(self._by_timeline(matches))

    def _by_comparing(self, matches: DataFrame, reposts: DataFrame) -> DataFrame:
        """Find the first matches by joining reposts. Asks posted once use `first_id` instead."""
        return (
            balanced_join(matches, reposts, ["ask_id"], "left", costly_left=True)
            .filter("copies = 1 OR posted_at <= sent_at")
            .withColumn(
                "opportunity_id", expr("if(copies = 1, first_id, opportunity_id)")
            )
            .groupBy(*PAIR_KEY)
            .agg(*[min_by(name, "msg_offset").alias(name) for name in MATCH_COLUMNS])
        )

    def _by_timeline(self, matches: DataFrame) -> DataFrame:
        """Find the first matches on one timeline of posts and messages, avoiding a cross product."""
        keys = ["ask_id", "student_id"]
        latest_matches = matches.groupBy(*keys).agg(F.max("sent_at").alias("sent_at"))
        post_events = (
            expand_to_requirements(
                latest_matches, self.posts, "opportunity_id", "posted_at"
            )
            .filter("posted_at <= sent_at")
            .selectExpr(*keys, "posted_at AS moment", "opportunity_id")
        )
        message_events = matches.select(
            *keys,
            col("sent_at").alias("moment"),
            "msg_offset",
            struct(*MATCH_COLUMNS).alias("fit")
        )
        # A post has a null offset, so it sorts before messages with the same timestamp.
        timeline = with_running_aggregates(
            post_events.unionByName(message_events, allowMissingColumns=True),
            keys,
            ["moment", "msg_offset", "opportunity_id"],
            {"first": min_after(col("fit"))},
        )
        return timeline.filter("opportunity_id IS NOT NULL").select(
            *PAIR_KEY, "first.*"
        )
