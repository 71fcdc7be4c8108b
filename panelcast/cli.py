"""Command-line interface: ``python -m panelcast JOB INPUT_DIR [--output DIR]``."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from dataclasses import Field, dataclass, fields
from datetime import date

from panelcast.jobs import JOBS
from panelcast.models import LINEAR_MODELS
from panelcast.protocol import ArimaProtocol, Protocol
from panelcast.session import build_session
from panelcast.sources.outputs import OutputDirectory


def _build_option(setting: Field) -> dict:
    option = setting.metadata["option"]
    boolean_option = {"action": argparse.BooleanOptionalAction, "help": option["help"]}
    return boolean_option if option["type"] is bool else option


# Maps the name of a job's ``**kwargs`` parameter to the class that defines its accepted settings.
PROTOCOLS = {"settings": Protocol, "arima_settings": ArimaProtocol}
JOB_OPTIONS = {
    **{
        field.name: _build_option(field)
        for protocol in PROTOCOLS.values()
        for field in fields(protocol)
    },
    "target_weeks": {"type": int, "help": "the weeks that an example's targets cover"},
    "keep_incomplete": {
        "action": "store_true",
        "help": "keep examples that leave the sheet",
    },
    "day": {"type": date.fromisoformat, "help": "the cut-off day, as in 2022-01-27"},
    "models": {"nargs": "+", "choices": LINEAR_MODELS, "help": "the models to publish"},
    "legacy": {
        "action": "store_true",
        "help": "use the earlier second-order forecast formula",
    },
}


@dataclass(frozen=True)
class CommandLine:
    """A CLI with one subcommand per job. ``options`` maps names to ``add_argument`` kwargs."""

    program: str
    description: str
    jobs: Mapping[str, Callable]
    options: Mapping[str, dict]

    def options_of(self, job: Callable) -> list[str]:
        """Return the options that match a parameter of the job or a field of its protocol."""
        names = set(inspect.signature(job).parameters)
        for kwargs_name in names & PROTOCOLS.keys():
            names.update(field.name for field in fields(PROTOCOLS[kwargs_name]))
        return [option for option in self.options if option in names]

    def parser(self) -> argparse.ArgumentParser:
        parser = argparse.ArgumentParser(
            prog=self.program, description=self.description
        )
        subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
        for name, job in self.jobs.items():
            docstring = inspect.getdoc(job)
            summary = docstring.splitlines()[0].replace("%", "%%")
            parameters = inspect.signature(job).parameters
            subparser = subparsers.add_parser(name, help=summary, description=docstring)
            if "paths" in parameters:
                subparser.add_argument(
                    "input", nargs="+", help="files, folders or patterns"
                )
            else:
                subparser.add_argument(
                    "input", help="the folder that holds the input tables"
                )
            output_param = parameters.get("output_dir")
            subparser.add_argument(
                "--output",
                required=output_param is not None
                and output_param.default is inspect.Parameter.empty,
                help="the folder for the job's tables, and for its returned rows as 'result'",
            )
            subparser.add_argument(
                "--show", type=int, default=20, metavar="N", help="rows to print"
            )
            for option in self.options_of(job):
                flag = f"--{option.replace('_', '-')}"
                subparser.add_argument(
                    flag, default=argparse.SUPPRESS, **self.options[option]
                )
        return parser

    def run(self, argv: Sequence[str] | None = None) -> None:
        args = self.parser().parse_args(argv)
        job = self.jobs[args.job]
        spark = build_session()
        options = {
            name: value for name, value in vars(args).items() if name in self.options
        }
        if "output_dir" in inspect.signature(job).parameters:
            options["output_dir"] = args.output
        result = job(spark, args.input, **options)
        if args.output:
            result = OutputDirectory(spark, args.output).write("result", result)
        result.show(args.show, truncate=60)


def main(argv: Sequence[str] | None = None) -> None:
    CommandLine("panelcast", "Forecast weekly series on Spark.", JOBS, JOB_OPTIONS).run(
        argv
    )
