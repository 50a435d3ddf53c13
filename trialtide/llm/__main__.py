"""Run a corpus job from the command line: `python -m trialtide.llm --help`."""

import inspect

from pyspark.sql import DataFrame

from trialtide.cli import main
from trialtide.llm import jobs

if __name__ == "__main__":
    own = (
        job
        for _, job in inspect.getmembers(jobs, inspect.isfunction)
        if job.__module__ == jobs.__name__
    )
    main(
        offered={
            job.__name__: job
            for job in own
            if inspect.signature(job).return_annotation is DataFrame
        }
    )
