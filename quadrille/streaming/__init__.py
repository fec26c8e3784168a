"""Streaming jobs that keep an output table up to date as files arrive.

Each job has the same signature as a batch job. It processes all available files and returns a snapshot
of its table. Rerunning it with the same ``output_dir`` resumes from its checkpoint. With
``poll_seconds``, it keeps running instead and polls for new files at that interval.

Late data is never dropped, so there are no watermarks and state does not expire.
"""
