"""Batch entry points. Each job reads tables from paths, writes its output and returns a report.

Timezone-aware timestamps are converted to local time using the time zone in the file's metadata. A job's ``zone``
arguments override that time zone and are required for files that do not specify one.
"""
