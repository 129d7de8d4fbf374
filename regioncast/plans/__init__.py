"""End-to-end jobs and the (spark, data_dir) query functions over a landed folder."""
