"""Streaming jobs that incrementally update warehouse tables as files arrive in the data directory.

Each run processes everything that has arrived since the previous run and then exits, so schedule it to meet
the table's freshness requirements. Checkpoints are stored in the warehouse alongside their tables.
Results are independent of arrival order, batch boundaries and restarts.

A ``.sql`` file named after each job defines its expected result in DuckDB SQL. The tests verify the job against it.
"""
