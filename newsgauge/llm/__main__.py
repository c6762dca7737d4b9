"""``python -m newsgauge.llm``: the corpus jobs and queries as commands."""

from newsgauge.cli import get_module_commands, main
from newsgauge.llm import jobs, queries

if __name__ == "__main__":
    main(jobs=get_module_commands(jobs) | get_module_commands(queries))
