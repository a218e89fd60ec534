"""Per-file extraction: import baskets, prototype import names and package docstrings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeloom.functions import imports, text


def source_files(code_files: DataFrame) -> DataFrame:
    """Files with content, renamed to ``repo_name, file_path, file_id, content``."""
    return code_files.where(F.col("content").isNotNull()).select(
        F.col("sample_repo_name").alias("repo_name"),
        F.col("sample_path").alias("file_path"),
        F.col("id").alias("file_id"),
        "content",
    )


def file_packages(code_files: DataFrame) -> DataFrame:
    """One basket per file id: sorted distinct root packages of its anchored imports, never empty.

    Extraction is a narrow projection over the whole text. Copies of a file share an id and are identical,
    so duplicates are removed on the small basket rows rather than on the file text. Empty baskets go after
    that: a filter before it would be pushed below the extraction and run the pattern a second time.
    """
    baskets = source_files(code_files).select(
        "repo_name", "file_path", "file_id", imports.anchored_packages(F.col("content")).alias("packages")
    )
    return baskets.dropDuplicates(["file_id"]).where(F.size("packages") > 0)


def file_packages_loose(code_files: DataFrame) -> DataFrame:
    """Prototype rule: sorted distinct names of every unanchored import match, per file id."""
    files = code_files.where(F.col("content").isNotNull()).select(
        F.col("id").alias("file_id"), imports.loose_packages(F.col("content")).alias("packages")
    )
    return files.dropDuplicates(["file_id"]).where(F.size("packages") > 0)


def imports_by_kind(code_files: DataFrame) -> DataFrame:
    """Distinct names per file and form (``from`` or ``import``), numbered in binary order.

    Copies of a file are removed after its names are found, so file text never goes through the shuffle.
    """
    files = code_files.where(F.col("content").isNotNull()).select(
        F.col("id").alias("file_id"),
        F.sort_array(F.array_distinct(imports.loose_from_names(F.col("content")))).alias("from"),
        F.sort_array(F.array_distinct(imports.loose_import_names(F.col("content")))).alias("import"),
    )
    kinds = files.dropDuplicates(["file_id"]).select(
        "file_id", F.inline(F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).alias("names")) for k in ("from", "import")]))
    )
    return kinds.select("file_id", "kind", F.posexplode("names").alias("pos", "name")).select(
        "file_id", "kind", (F.col("pos") + 1).cast("int").alias("pos"), "name"
    )


def init_files(code_files: DataFrame, name: str = "__init__.py") -> DataFrame:
    """Files whose last path segment is exactly ``name``."""
    return code_files.where(text.last_segment(F.col("sample_path")) == name)


def chosen_docstrings(code_files: DataFrame, missing: str = text.MISSING_DOCSTRING) -> DataFrame:
    """Per ``(repo_name, file_path)`` of package ``__init__.py`` files, the first of the sorted set of
    one-line docstrings, where a file without one contributes ``missing``.

    The first element of a sorted set is its minimum, so this is a ``min`` aggregate with map-side
    partial aggregation; duplicate copies of a file cannot change it.
    """
    files = init_files(code_files).select(
        F.col("sample_repo_name").alias("repo_name"),
        F.col("sample_path").alias("file_path"),
        text.one_line_docstring(F.col("content"), missing).alias("docstring"),
    )
    return files.groupBy("repo_name", "file_path").agg(F.min("docstring").alias("docstring"))


def docstring_corpus(code_files: DataFrame, missing: str = text.MISSING_DOCSTRING) -> DataFrame:
    """Documented package ``__init__.py`` files: ``repo_name, file_path, package, docstring``."""
    chosen = chosen_docstrings(code_files, missing)
    return chosen.where(F.col("docstring") != missing).select(
        "repo_name", "file_path", text.last_segment(F.col("repo_name")).alias("package"), "docstring"
    )


def mean_docstring_length(code_files: DataFrame, missing: str = text.MISSING_DOCSTRING) -> DataFrame:
    """Number of ``__init__.py`` files and the mean length of their chosen value, sentinel included."""
    return chosen_docstrings(code_files, missing).agg(
        F.count(F.lit(1)).alias("files"), F.avg(F.length("docstring")).cast("double").alias("mean_length")
    )


def repo_package_counts(baskets: DataFrame) -> DataFrame:
    """Files per repository and package, and their share of the repository's files with a basket.

    Baskets hold one row per file id with distinct packages, so plain counts are distinct-file counts and
    both aggregates combine map-side, even for a repository that holds a large share of all files.
    """
    per_pair = baskets.select("repo_name", F.explode("packages").alias("package")).groupBy(
        "repo_name", "package"
    ).agg(F.count(F.lit(1)).alias("files"))
    per_repo = baskets.groupBy("repo_name").agg(F.count(F.lit(1)).alias("repo_files"))
    return per_pair.join(per_repo, "repo_name").select(
        "repo_name", "package", "files", (F.col("files") / F.col("repo_files")).alias("share")
    )


def project_names(code_files: DataFrame) -> DataFrame:
    """Distinct ``(repo_name, package)`` that a repository's own folders and ``.py`` files can be imported by."""
    parts = F.split("sample_path", "/")
    module = F.regexp_replace(F.element_at(parts, -1), r"\.py\z", "")
    folders = F.slice(parts, 1, F.size(parts) - 1)
    names = F.when(F.endswith("sample_path", F.lit(".py")), F.array_append(folders, module)).otherwise(folders)
    rows = code_files.select(F.col("sample_repo_name").alias("repo_name"), F.explode(names).alias("package"))
    return rows.where(F.col("package").rlike(r"\A\w+\z")).distinct()


def own_modules(code_files: DataFrame) -> DataFrame:
    """``package, files, own_files, share``: how many files import a name from their own repository.

    An import is the repository's own when it is relative, or when a folder or module of the repository has that name.
    Files are counted per repository and name before they meet the repository's names, so a name that most files import
    is one small row per repository in the join.
    """
    files = source_files(code_files).select(
        "repo_name", "file_id", imports.anchored_packages(F.col("content")).alias("packages"),
        imports.relative_packages(F.col("content")).alias("relative"),
    )
    uses = files.dropDuplicates(["file_id"]).select("repo_name", "relative", F.explode("packages").alias("package"))
    counted = uses.groupBy("repo_name", "package").agg(
        F.count("*").alias("files"), F.count_if(F.array_contains("relative", F.col("package"))).alias("relative")
    )
    named = counted.join(project_names(code_files).withColumn("own", F.lit(True)), ["repo_name", "package"], "left")
    own = F.when(F.col("own"), F.col("files")).otherwise(F.col("relative"))
    return named.groupBy("package").agg(F.sum("files").alias("files"), F.sum(own).alias("own_files")).select(
        "package", "files", "own_files", (F.col("own_files") / F.col("files")).alias("share")
    )
