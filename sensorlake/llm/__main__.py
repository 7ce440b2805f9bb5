"""Entry point for ``python -m sensorlake.llm``, which exposes each query in this package as a subcommand."""

from sensorlake.cli import get_module_commands, main
from sensorlake.llm import queries

if __name__ == "__main__":
    main(offered=get_module_commands(queries))
