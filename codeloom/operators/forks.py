"""Forks and the repository they come from, told by the commits they share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeloom.operators.components import connected_components
from codeloom.workspace import cut_lineage


def fork_families(commit_log: DataFrame) -> DataFrame:
    """``repo_name, commits, main_repo, family_size`` for every repository that a commit names.

    Repositories that share a commit, directly or through others, are one family. Its main repository is the one with
    the most commits, the first by name if several have as many. Forks share most of their history, so commits
    are first counted by the set of repositories that hold them. Only those few sets are unfolded.
    """
    holders = F.array_sort(F.array_distinct(F.array_compact("repo_name"))).alias("holders")
    sets = cut_lineage(commit_log.select("commit", holders).dropDuplicates(["commit"]).groupBy("holders").agg(F.count("*").alias("n")))
    repos = cut_lineage(sets.select(F.explode("holders").alias("repo_name"), "n").groupBy("repo_name").agg(F.sum("n").alias("commits")))
    links = sets.select(F.explode("holders").alias("a"), F.element_at("holders", 1).alias("b"))
    family = connected_components(links).select(F.col("node").alias("repo_name"), "component")
    placed = cut_lineage(repos.join(family, "repo_name", "left").withColumn("component", F.coalesce("component", "repo_name")))
    first = F.min(F.struct((-F.col("commits")).alias("order"), "repo_name"))["repo_name"]
    families = placed.groupBy("component").agg(first.alias("main_repo"), F.count("*").alias("family_size"))
    return placed.join(families, "component").select("repo_name", "commits", "main_repo", "family_size")
