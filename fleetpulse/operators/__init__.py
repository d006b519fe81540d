"""DataFrame-to-DataFrame operators of the pipeline: landing, staging, the
route dimension, speed derivation, hourly KPIs and reports. None of them
writes anything; the plans package does the loads."""
