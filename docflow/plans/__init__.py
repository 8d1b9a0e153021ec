"""Named jobs: each reads a folder of tables and returns its result as a DataFrame.

Every job takes ``(spark, folder)`` plus keyword parameters with the documented defaults.
Jobs that also maintain tables write them under ``out_dir`` (default: a fresh run folder
inside the session's shared work folder, see ``docflow.session.work_dir``).
"""
