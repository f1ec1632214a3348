"""Social network jobs over posts, comments, likes and directed friendship edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.columns import pearson
from tidewater.operators.forest import find_roots
from tidewater.operators.graph import all_two_hop_pairs, reach_bounds, two_hop_reach
from tidewater.operators.influence import page_rank
from tidewater.operators.ranking import top_k
from tidewater.operators.similarity import similar_pairs, top_jaccard_pairs
from tidewater.operators.suggestions import suggest_links
from tidewater.session import materialize
from tidewater.sources.tables import read_table


def _tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


def person_activity_union_from(posts, comments, likes, knows) -> DataFrame:
    """Bag union of every activity with its kind, object and date; repeats stay."""
    return (
        posts.select("person_id", F.lit("post").alias("kind"), F.col("post_id").alias("object_id"), "creation_date")
        .unionByName(comments.select("person_id", F.lit("comment").alias("kind"),
                                     F.col("comment_id").alias("object_id"), "creation_date"))
        .unionByName(likes.select("person_id", F.lit("like").alias("kind"),
                                  F.col("post_id").alias("object_id"), "creation_date"))
        .unionByName(knows.select(F.col("person1_id").alias("person_id"), F.lit("knows").alias("kind"),
                                  F.col("person2_id").alias("object_id"), "creation_date"))
    )


def person_activity_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """All posts, comments, likes and outgoing friend edges as one activity table."""
    return person_activity_union_from(*_tables(spark, data_dir, "posts", "comments", "likes", "knows"))


def most_active_people(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` people with the most activities of all four kinds combined.

    The union is narrow and the count combines map-side, so a very active person
    costs one partial count per partition.
    """
    posts, comments, likes, knows = _tables(spark, data_dir, "posts", "comments", "likes", "knows")
    people = (
        posts.select("person_id")
        .unionByName(comments.select("person_id"))
        .unionByName(likes.select("person_id"))
        .unionByName(knows.select(F.col("person1_id").alias("person_id")))
    )
    counts = people.groupBy("person_id").agg(F.count("*").alias("activity"))
    return top_k(counts, [F.desc("activity"), F.asc("person_id")], k)


def reply_counts(comments: DataFrame) -> DataFrame:
    """Replies per post (comments whose ``reply_of_post`` is set)."""
    return (
        comments.where(F.col("reply_of_post").isNotNull())
        .groupBy(F.col("reply_of_post").alias("post_id"))
        .agg(F.count("*").alias("n_replies"))
    )


def top_post_authors(spark: SparkSession, data_dir: str, k: int = 10, count_likes: bool = False) -> DataFrame:
    """The ``k`` posts with the highest score, 1 + replies (+ likes), with their creators.

    Replies and likes are counted per post before meeting the posts table, so each
    join side holds one row per post.
    """
    posts, comments, likes = _tables(spark, data_dir, "posts", "comments", "likes")
    scored = posts.select("post_id", "person_id").join(reply_counts(comments), "post_id", "left")
    score = F.lit(1) + F.coalesce(F.col("n_replies"), F.lit(0))
    if count_likes:
        like_counts = likes.groupBy("post_id").agg(F.count("*").alias("n_likes"))
        scored = scored.join(like_counts, "post_id", "left")
        score = score + F.coalesce(F.col("n_likes"), F.lit(0))
    scored = scored.select("post_id", "person_id", score.cast("bigint").alias("score"))
    return top_k(scored, [F.desc("score"), F.asc("post_id")], k)


def friend_edges(knows: DataFrame) -> DataFrame:
    """Distinct directed edges ``(src, dst)`` from friendship rows."""
    return knows.select(F.col("person1_id").alias("src"), F.col("person2_id").alias("dst")).distinct()


def knows_two_hop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct (person, reached) pair within one or two edges, with the hop count."""
    (knows,) = _tables(spark, data_dir, "knows")
    return all_two_hop_pairs(friend_edges(knows)).select(
        F.col("src").alias("person_id"), F.col("dst").alias("reached_id"), "hops"
    )


def friend_reach_top(spark: SparkSession, data_dir: str, k: int = 10, include_self: bool = True) -> DataFrame:
    """The ``k`` people reaching the most distinct people within two directed hops.

    Degrees alone bound everyone's reach. The ``k`` people with the highest bounds are
    expanded first, and then only those whose bound is no lower than the worst of them.
    """
    (knows,) = _tables(spark, data_dir, "knows")
    edges = friend_edges(knows)
    bounds = materialize(reach_bounds(edges), "friend-reach")

    def best(starts: DataFrame) -> DataFrame:
        reach = two_hop_reach(edges, starts).withColumnRenamed("src", "person_id")
        if not include_self:
            back = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
            mutual = edges.join(back, ["src", "dst"]).select(F.col("src").alias("person_id")).distinct().withColumn("itself", F.lit(1))
            reach = reach.join(mutual, "person_id", "left")
            reach = reach.select("person_id", (F.col("reach") - F.coalesce("itself", F.lit(0))).alias("reach")).where("reach > 0")
        return top_k(reach, [F.desc("reach"), F.asc("person_id")], k)

    first = best(top_k(bounds, [F.desc("bound"), F.asc("src")], k)).collect()
    floor = first[-1].reach if len(first) == k else 0
    return best(bounds.where(F.col("bound") >= floor))


def posts_likes_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of posts written and likes given, over people with both."""
    posts, likes = _tables(spark, data_dir, "posts", "likes")
    n_posts = posts.groupBy("person_id").agg(F.count("*").alias("n_posts"))
    n_likes = likes.groupBy("person_id").agg(F.count("*").alias("n_likes"))
    both = n_posts.join(n_likes, "person_id")
    return both.agg(F.count("*").alias("n_people"), pearson("n_posts", "n_likes").alias("r"))


def post_people(posts: DataFrame, comments: DataFrame, likes: DataFrame) -> DataFrame:
    """Distinct ``(post_id, person_id)``: the creator, reply authors and likers of each
    post in ``posts``."""
    creators = posts.select("post_id", "person_id")
    repliers = comments.where(F.col("reply_of_post").isNotNull()).select(
        F.col("reply_of_post").alias("post_id"), "person_id"
    )
    likers = likes.select("post_id", "person_id")
    involved = repliers.unionByName(likers).join(posts.select("post_id"), "post_id", "left_semi")
    return creators.unionByName(involved).distinct()


def post_people_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sorted distinct people involved with each post, and how many."""
    posts, comments, likes = _tables(spark, data_dir, "posts", "comments", "likes")
    members = post_people(posts, comments, likes)
    return members.groupBy("post_id").agg(
        F.array_sort(F.collect_list("person_id")).alias("people"), F.count("*").alias("n_people")
    )


def similar_posts_top(
    spark: SparkSession, data_dir: str, min_users: int = 13, k: int = 10, mirrored: bool = True
) -> DataFrame:
    """Pairs of posts with the most similar sets of involved people, by Jaccard."""
    posts, comments, likes = _tables(spark, data_dir, "posts", "comments", "likes")
    members = post_people(posts, comments, likes).select(
        F.col("post_id").alias("item"), F.col("person_id").alias("member")
    )
    pairs = top_jaccard_pairs(members, min_size=min_users, k=k, mirrored=mirrored)
    return pairs.select(
        F.col("item_a").alias("post_a"), F.col("item_b").alias("post_b"), "shared", "jaccard"
    )


def similar_posts_threshold(spark: SparkSession, data_dir: str, threshold: float = 0.5, min_users: int = 13,
                            mirrored: bool = True) -> DataFrame:
    """Every pair of posts whose sets of involved people have at least the given Jaccard similarity."""
    members = post_people(*_tables(spark, data_dir, "posts", "comments", "likes")).select(
        F.col("post_id").alias("item"), F.col("person_id").alias("member")
    )
    pairs = similar_pairs(members, min_users, threshold, mirrored)
    return pairs.select(F.col("item_a").alias("post_a"), F.col("item_b").alias("post_b"), "shared", "jaccard")


def discussion_threads_from(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Size, people, depth and latest comment of the whole discussion under each post.

    A comment hangs on the post it answers, else on the comment it answers. Comments
    whose chain of answers never reaches a post in ``posts`` belong to no discussion.
    Comments are first summed up per post and author, so a post with very many of them
    is combined where they are stored.
    """
    links = comments.select(
        F.col("comment_id").alias("node"), F.col("reply_of_comment").alias("parent"), F.col("reply_of_post").alias("root")
    )
    roots = find_roots(links).select(F.col("node").alias("comment_id"), F.col("root").alias("post_id"), "depth")
    placed = comments.select("comment_id", "person_id", "creation_date").join(roots, "comment_id")
    by_author = placed.groupBy("post_id", "person_id").agg(
        F.count("*").alias("n"), F.max("depth").alias("depth"), F.max("creation_date").alias("latest")
    )
    threads = by_author.groupBy("post_id").agg(
        F.sum("n").alias("n_comments"), F.count("person_id").alias("n_people"),
        F.max("depth").alias("max_depth"), F.max("latest").alias("last_comment"),
    )
    return posts.select("post_id").join(threads, "post_id", "left").fillna(0, ["n_comments", "n_people", "max_depth"])


def discussion_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per post with its whole discussion, replies to replies included."""
    return discussion_threads_from(*_tables(spark, data_dir, "posts", "comments"))


def friendships(knows: DataFrame) -> DataFrame:
    """Distinct edges ``(src, dst)`` between different people."""
    return friend_edges(knows).where("src != dst")


def person_influence(spark: SparkSession, data_dir: str, damping: float = 0.85) -> DataFrame:
    """Everyone's PageRank in the friendship graph; the scores sum to 1."""
    (knows,) = _tables(spark, data_dir, "knows")
    return page_rank(friendships(knows), damping).withColumnRenamed("node", "person_id")


def friend_suggestions(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For each person the ``k`` people they share most friends with and don't have as friends yet."""
    (knows,) = _tables(spark, data_dir, "knows")
    return suggest_links(friendships(knows), k).select(
        F.col("src").alias("person_id"), F.col("dst").alias("suggested_id"), F.col("shared").alias("shared_friends"), "rank"
    )


def person_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the people first active in the same month, how many are active in each month since.

    Posts, comments, likes and new friendships count as activity. Each person is reduced
    to their active months before anything is shuffled, so very active people cost no more.
    """
    activity = person_activity_union_from(*_tables(spark, data_dir, "posts", "comments", "likes", "knows"))
    month = F.trunc("creation_date", "month").alias("month")
    months = activity.select("person_id", month).where("person_id is not null and month is not null").distinct()
    joined = F.min("month").over(Window.partitionBy("person_id"))
    active = months.withColumn("cohort", joined).groupBy("cohort", "month").agg(F.count("*").alias("n_active"))
    # Everyone is active in their first month; there are only as many rows as pairs of months.
    n_people = F.max(F.when(F.col("month") == F.col("cohort"), F.col("n_active"))).over(Window.partitionBy("cohort"))
    return active.withColumn("n_people", n_people).select(
        "cohort", "month", "n_people", "n_active", (F.col("n_active") / F.col("n_people")).alias("share")
    )


# ------------------------------------------------------------- expected-result SQL

DISCUSSION_THREADS_SQL = """
WITH RECURSIVE t AS (
  SELECT comment_id, reply_of_post AS post_id, 1 AS depth, person_id, creation_date
  FROM comments WHERE reply_of_post IN (SELECT post_id FROM posts)
  UNION ALL
  SELECT c.comment_id, t.post_id, t.depth + 1, c.person_id, c.creation_date
  FROM comments c JOIN t ON c.reply_of_comment = t.comment_id WHERE c.reply_of_post IS NULL)
SELECT p.post_id, count(t.comment_id) AS n_comments, count(DISTINCT t.person_id) AS n_people,
  coalesce(max(t.depth), 0) AS max_depth, max(t.creation_date) AS last_comment
FROM posts p LEFT JOIN t USING (post_id) GROUP BY p.post_id
"""

FRIEND_SUGGESTIONS_SQL = """
WITH e AS (SELECT DISTINCT person1_id AS s, person2_id AS d FROM knows WHERE person1_id <> person2_id),
c AS (SELECT a.s, b.d, count(*) AS shared FROM e a JOIN e b ON a.d = b.s WHERE a.s <> b.d GROUP BY 1, 2)
SELECT s AS person_id, d AS suggested_id, shared AS shared_friends,
  row_number() OVER (PARTITION BY s ORDER BY shared DESC, d) AS rank
FROM c WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.s = c.s AND e.d = c.d) QUALIFY rank <= 10
"""

PERSON_ACTIVITY_UNION_SQL = """
SELECT person_id, 'post' AS kind, post_id AS object_id, creation_date FROM posts
UNION ALL SELECT person_id, 'comment', comment_id, creation_date FROM comments
UNION ALL SELECT person_id, 'like', post_id, creation_date FROM likes
UNION ALL SELECT person1_id, 'knows', person2_id, creation_date FROM knows
"""

MOST_ACTIVE_PEOPLE_SQL = """
SELECT person_id, count(*) AS activity FROM (
  SELECT person_id FROM posts UNION ALL SELECT person_id FROM comments
  UNION ALL SELECT person_id FROM likes UNION ALL SELECT person1_id FROM knows)
GROUP BY person_id ORDER BY activity DESC, person_id LIMIT 10
"""

TOP_POST_AUTHORS_SQL = """
SELECT p.post_id, p.person_id, 1 + count(c.comment_id) AS score
FROM posts p LEFT JOIN comments c ON c.reply_of_post = p.post_id
GROUP BY p.post_id, p.person_id ORDER BY score DESC, p.post_id LIMIT 10
"""

_TWO_HOP = """
WITH e AS (SELECT DISTINCT person1_id AS s, person2_id AS d FROM knows),
p AS (SELECT s, d, 1 AS hops FROM e UNION ALL SELECT a.s, b.d, 2 FROM e a JOIN e b ON a.d = b.s)
"""

KNOWS_TWO_HOP_SQL = _TWO_HOP + "SELECT s AS person_id, d AS reached_id, min(hops) AS hops FROM p GROUP BY 1, 2"

FRIEND_REACH_TOP_SQL = _TWO_HOP + """
SELECT s AS person_id, count(DISTINCT d) AS reach FROM p GROUP BY 1 ORDER BY reach DESC, person_id LIMIT 10
"""

POSTS_LIKES_CORRELATION_SQL = """
WITH a AS (SELECT person_id, count(*) AS np FROM posts GROUP BY 1),
b AS (SELECT person_id, count(*) AS nl FROM likes GROUP BY 1),
j AS (SELECT np, nl FROM a JOIN b USING (person_id))
SELECT count(*) AS n_people,
  CASE WHEN stddev_pop(np) * stddev_pop(nl) = 0 THEN NULL
       ELSE covar_pop(np, nl) / (stddev_pop(np) * stddev_pop(nl)) END AS r FROM j
"""

_POST_PEOPLE = """
WITH m AS (
  SELECT post_id, person_id FROM posts
  UNION SELECT reply_of_post, person_id FROM comments WHERE reply_of_post IN (SELECT post_id FROM posts)
  UNION SELECT post_id, person_id FROM likes WHERE post_id IN (SELECT post_id FROM posts))
"""

POST_PEOPLE_SETS_SQL = _POST_PEOPLE + """
SELECT post_id, list_sort(list(person_id)) AS people, count(*) AS n_people FROM m GROUP BY post_id
"""

SIMILAR_POSTS_THRESHOLD_SQL = _POST_PEOPLE + """,
n AS (SELECT post_id, count(*) AS sz FROM m GROUP BY 1 HAVING count(*) >= 13),
o AS (SELECT a.post_id AS post_a, b.post_id AS post_b, count(*) AS shared
      FROM m a JOIN m b ON a.person_id = b.person_id AND a.post_id <> b.post_id GROUP BY 1, 2)
SELECT post_a, post_b, shared, shared / (na.sz + nb.sz - shared) AS jaccard
FROM o JOIN n na ON na.post_id = post_a JOIN n nb ON nb.post_id = post_b WHERE shared / (na.sz + nb.sz - shared) >= 0.5
"""

SIMILAR_POSTS_TOP_SQL = _POST_PEOPLE + """,
n AS (SELECT post_id, count(*) AS sz FROM m GROUP BY 1 HAVING count(*) >= 13),
k AS (SELECT m.* FROM m JOIN n USING (post_id)),
o AS (SELECT a.post_id AS post_a, b.post_id AS post_b, count(*) AS shared
      FROM k a JOIN k b ON a.person_id = b.person_id AND a.post_id <> b.post_id GROUP BY 1, 2),
z AS (SELECT a.post_id AS post_a, b.post_id AS post_b, 0 AS shared FROM n a JOIN n b ON a.post_id <> b.post_id
      WHERE (SELECT count(*) FROM o) < 10
        AND NOT EXISTS (SELECT 1 FROM o WHERE o.post_a = a.post_id AND o.post_b = b.post_id)),
u AS (SELECT * FROM o UNION ALL SELECT * FROM z)
SELECT post_a, post_b, shared, shared::DOUBLE / (na.sz + nb.sz - shared) AS jaccard
FROM u JOIN n na ON na.post_id = u.post_a JOIN n nb ON nb.post_id = u.post_b
ORDER BY jaccard DESC, post_a, post_b LIMIT 10
"""

PERSON_RETENTION_SQL = """
WITH a AS (
  SELECT person_id, creation_date FROM posts UNION ALL SELECT person_id, creation_date FROM comments
  UNION ALL SELECT person_id, creation_date FROM likes UNION ALL SELECT person1_id, creation_date FROM knows),
m AS (SELECT DISTINCT person_id, date_trunc('month', creation_date)::DATE AS month FROM a WHERE person_id IS NOT NULL AND creation_date IS NOT NULL),
c AS (SELECT person_id, min(month) AS cohort FROM m GROUP BY person_id),
n AS (SELECT cohort, count(*) AS n_people FROM c GROUP BY cohort)
SELECT cohort, month, n_people, count(*) AS n_active, count(*) / n_people AS share
FROM m JOIN c USING (person_id) JOIN n USING (cohort) GROUP BY cohort, month, n_people
"""
