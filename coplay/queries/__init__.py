"""Ready-made jobs and reports, each a function of a session and a folder of input tables.

They use the standard settings, as of the run time that :mod:`coplay.queries.inputs` reads from the
session. Those that write tables do so in a scratch folder; to keep the tables, use the job's own
command (:mod:`coplay.commands`) or call it with a folder of your own. Beside each module, ``*_sql``
states the same results in plain DuckDB SQL, against which the tests check them.
"""
