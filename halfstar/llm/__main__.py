from halfstar.cli import main
from halfstar.llm.jobs import JOBS

main(jobs={job.__name__: job for job in JOBS})
