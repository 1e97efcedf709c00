"""The start-up job in a folder that also holds its own and other output."""

from mandatelens.plans import dataset
from mandatelens.sources import commits

ENGAGEMENTS = "engagement_id, status, start_date, close_date, fee_kEUR, region, country, practice, level, client_size, lead_partner".split(", ")


def test_a_rerun_in_the_same_folder_reads_new_exports(spark, tmp_path):
    folder = str(tmp_path)

    def export(n, mode):
        # Made-up engagements, all alike but for their ids.
        rows = [(f"E{n}", "Closed", "2024-01-02", "2024-02-03", "10", "EMEA", "DE", "Technology", "VP", "Small", "A. Partner", n)]
        spark.createDataFrame(rows, ", ".join(f"{c} string" for c in ENGAGEMENTS) + ", row_seq long").write.mode(mode).parquet(f"{folder}/engagements.parquet")

    export(1, "error")
    milestones = "engagement_id string, milestone string, milestone_date string, candidate_count string, notes string, row_seq long"
    spark.createDataFrame([], milestones).write.parquet(f"{folder}/milestones.parquet")
    commits.publish_one(spark, folder, "report/some_report", folder)  # another job's record
    assert dataset.load_dataset(spark, folder).engagements.count() == 1
    assert dataset.startup_job(spark, folder, folder).count() == 1
    export(2, "append")
    assert dataset.startup_job(spark, folder, folder).count() == 2
    assert dataset.load_dataset(spark, folder).engagements.count() == 2
