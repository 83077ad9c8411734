"""Summary statistics, Markdown report and chart data for the clean cohort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, struct, when

from cohortsmith.config import DEFAULT_CONFIG, Config
from cohortsmith.functions.numeric import percent
from cohortsmith.functions.text import (
    fill_template,
    map_code_to_label,
    format_one_decimal,
)
from cohortsmith.operators.charts import BoxPlot, density_grid, scatter_points
from cohortsmith.operators.columns import explode_variants
from cohortsmith.operators.quantiles import (
    ROWS,
    VALUE,
    Distribution,
    sample_stddev,
    mean,
    median,
    nearest_quantile,
    count_rows_where,
)
from cohortsmith.operators.summary import round_doubles, summarize
from cohortsmith.operators.values import label_from_table
from cohortsmith.plans.stages import AGE, BMI, DURATION, READMITTED, Cohort, joint_types
from cohortsmith.sources.exports import markdown_table
from cohortsmith.sources.registry import Registry
from cohortsmith.storage import Folder, materialize, output_folder

REPORT_FILE = "clinical_summary.md"
SUMMARY_COLUMNS = (AGE, BMI, DURATION, READMITTED)
CELL_YEARS, CELL_MINUTES = 5, 10

# Report text: headings, row labels with their cell templates, and chart labels.
REPORT_HEADING = (
    "# Clinical Summary Report\n\n## Demographic & Procedural Characteristics\n\n"
)
REPORT_ROWS = (
    ("Cohort Distribution, N (%)", "{} ({}%)", ("n_count", "share_pct")),
    ("Age at Procedure (Years), Mean ± SD", "{} (±{})", ("age_mean", "age_std")),
    (
        "Body Mass Index (BMI), Median [IQR]",
        "{} [{}–{}]",
        ("bmi_median", "bmi_q25", "bmi_q75"),
    ),
    ("Surgical Duration (Minutes), Mean ± SD", "{} (±{})", ("surg_mean", "surg_std")),
    ("90-Day Readmission Rate, N (%)", "{} ({}%)", ("readmit_count", "readmit_pct")),
)
NO_VALUE = "--"
READMISSION_LABELS = {0: "No Readmission", 1: "90-Day Readmit"}


def cohort_summary(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Summarize clean cohort size, age, BMI, duration and readmissions by joint, to one decimal."""
    clean_df = Cohort.read(spark, data_dir, config).clean
    return summary_by_joint(
        Distribution.of_measures(clean_df, SUMMARY_COLUMNS, ["joint_type"])
    )


def cohort_summary_rollup(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Roll up unrounded statistics by hospital, region and registry, per joint type and overall.

    The cohort is aggregated once by hospital and joint type. Higher levels sum those counts.
    """
    registry = Registry(spark, data_dir, config)
    clean_df = Cohort.of(registry).clean
    counts = Distribution.of_measures(
        clean_df, SUMMARY_COLUMNS, ["hospital_id", "joint_type"]
    ).counts
    counts = label_from_table(
        counts, registry.read("value_maps"), "hospital_id", "region"
    )
    unit_by_level = {
        "hospital": col("hospital_id"),
        "region": coalesce("region", lit("UNMAPPED")),
        "registry": "ALL",
    }
    grouping_sets = [
        {"level": level, "unit": unit, "joint_type": joint}
        for level, unit in unit_by_level.items()
        for joint in (col("joint_type"), "ALL")
    ]
    group_cols = ["level", "unit", "joint_type", "measure"]
    rollup = Distribution.from_parts(
        explode_variants(counts, grouping_sets, keep=["measure", VALUE, ROWS]),
        group_cols,
    )
    return describe(Distribution(materialize(rollup.counts), group_cols)).drop(
        "readmit_count"
    )


def cohort_report_table(
    spark: SparkSession,
    data_dir: str,
    config: Config = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """The formatted table of cohort characteristics, also written as ``clinical_summary.md``."""
    out_folder = output_folder(spark, out_dir, "cohort_report_table")
    return write_report(
        cohort_summary(spark, data_dir, config), joint_types(config), out_folder
    )


def bmi_box_stats(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Compute BMI quartiles and whiskers by joint type and readmission status."""
    return bmi_box_plot(Cohort.read(spark, data_dir, config).clean).boxes()


def bmi_box_fliers(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Return the cohort rows whose BMI is outside their group's box plot whiskers."""
    clean_df = Cohort.read(spark, data_dir, config).clean
    points = materialize(clean_df.select("joint_type", READMITTED, "procedure_id", BMI))
    return bmi_box_plot(points).fliers()


def age_duration_scatter(
    spark: SparkSession,
    data_dir: str,
    config: Config = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Write all age vs. duration points to the ``scatter`` table, partitioned by joint type."""
    points = age_duration_points(Cohort.read(spark, data_dir, config).clean)
    out_folder = output_folder(spark, out_dir, "age_duration_scatter")
    return (out_folder / "scatter").write_table(points, partition_by=["joint_type"])


def age_duration_density(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Count scatter points in bins of 5 years by 10 minutes, for cohorts too large to plot."""
    return age_duration_grid(Cohort.read(spark, data_dir, config).clean)


def describe(distribution: Distribution) -> DataFrame:
    """Compute unrounded statistics per group from the value counts of ``SUMMARY_COLUMNS``."""
    measure_stats = distribution.summarize(
        mean=mean(),
        std=sample_stddev(),
        median=median(),
        q25=nearest_quantile(0.25),
        q75=nearest_quantile(0.75),
        events=count_rows_where(col(VALUE) == 1),
    )

    def get_stat(measure: str, name: str) -> Column:
        return F.max(when(col("measure") == measure, col(name)))

    row_count = get_stat(READMITTED, "n")
    readmit_count = get_stat(READMITTED, "events")
    aggregations = {
        "n_count": row_count,
        **{f"age_{name}": get_stat(AGE, name) for name in ("mean", "std")},
        **{f"bmi_{name}": get_stat(BMI, name) for name in ("median", "q25", "q75")},
        **{f"surg_{name}": get_stat(DURATION, name) for name in ("mean", "std")},
        "readmit_count": readmit_count,
        "readmit_pct": percent(readmit_count, row_count),
    }
    return summarize(
        measure_stats,
        [name for name in distribution.by if name != "measure"],
        aggregations,
    )


def summary_by_joint(distribution: Distribution) -> DataFrame:
    """Aggregate value counts to joint type and return the rounded summary, sorted by joint type."""
    by_joint = distribution.regroup(["joint_type", "measure"])
    return round_doubles(describe(by_joint)).orderBy("joint_type")


def report_table(summary_df: DataFrame, joints: Sequence[str]) -> DataFrame:
    """Format the summary with a row per characteristic, a column per joint type and a total."""
    pivoted_df = summary_df.agg(
        F.sum("n_count").alias("total"),
        *[F.max(when(col("joint_type") == j, struct("*"))).alias(j) for j in joints],
    )

    def format_stat(joint: str, name: str) -> Column:
        if name == "share_pct":
            return format_one_decimal(percent(col(joint)["n_count"], col("total")))
        return (
            col(joint)[name]
            if name.endswith("_count")
            else format_one_decimal(col(joint)[name])
        )

    def format_cell(joint: str, template: str, stat_names: Sequence[str]) -> Column:
        text = fill_template(
            template, *[format_stat(joint, name) for name in stat_names]
        )
        return coalesce(text, lit(NO_VALUE))

    total_cell = fill_template("{} (100.0%)", col("total"))
    row_exprs = [
        {
            "row_no": lit(row_no).cast("bigint"),
            "variable": variable,
            **{
                joint.lower(): format_cell(joint, template, stat_names)
                for joint in joints
            },
            "total_cohort": total_cell if row_no == 1 else NO_VALUE,
        }
        for row_no, (variable, template, stat_names) in enumerate(REPORT_ROWS, start=1)
    ]
    return explode_variants(pivoted_df.where(isnotnull("total")), row_exprs)


def write_report(
    summary_df: DataFrame, joints: Sequence[str], folder: Folder
) -> DataFrame:
    """Write the ``report_table`` table and its Markdown version to the folder."""
    report_df = (folder / "report_table").write_table(report_table(summary_df, joints))
    folder.write_text(REPORT_FILE, report_markdown(report_df, joints))
    return report_df


def report_markdown(report_df: DataFrame, joints: Sequence[str]) -> str:
    """Render the five-row report table as Markdown, with group sizes in the column headers."""
    rows = [row[1:] for row in sorted(report_df.collect())]
    titles = [*(joint.title() for joint in joints), "Total Cohort"]
    count_cells = rows[0][1:] if rows else [NO_VALUE] * len(titles)
    sizes = ["0" if cell == NO_VALUE else cell.split()[0] for cell in count_cells]
    headers = [
        "Variable",
        *(f"{title} (N = {size})" for title, size in zip(titles, sizes)),
    ]
    body = [(f"**{variable}**", *cells) for variable, *cells in rows]
    return REPORT_HEADING + markdown_table(headers, body)


def bmi_box_plot(
    clean_df: DataFrame, distribution: Distribution | None = None
) -> BoxPlot:
    """Build the BMI box plot by joint type and readmission status.

    If given, ``distribution`` supplies precomputed value counts grouped by both.
    """
    label = map_code_to_label(col(READMITTED), READMISSION_LABELS).alias(
        "readmit_label"
    )
    points = clean_df.select("joint_type", label, "procedure_id", BMI)
    group_cols = ["joint_type", "readmit_label"]
    if distribution is None:
        return BoxPlot(points, BMI, group_cols)
    counts = distribution.counts.where(col("measure") == BMI).select("*", label)
    return BoxPlot(points, BMI, group_cols, Distribution.from_parts(counts, group_cols))


def age_duration_points(clean_df: DataFrame) -> DataFrame:
    """Return the points for the age vs. duration scatter plot."""
    return scatter_points(clean_df, AGE, DURATION, "joint_type")


def age_duration_grid(clean_df: DataFrame) -> DataFrame:
    """Count the age vs. duration points in each grid cell."""
    axes = {"age_from": (AGE, CELL_YEARS), "duration_from": (DURATION, CELL_MINUTES)}
    return density_grid(age_duration_points(clean_df), "joint_type", axes)
