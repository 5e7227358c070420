"""Command line: ``python -m cratehouse.llm JOB SOURCE [options]``."""

from cratehouse import cli
from cratehouse.llm.decontamination import benchmark_contamination
from cratehouse.llm.fingerprints import changed_paragraphs
from cratehouse.llm.jaccard_join import near_duplicate_classes
from cratehouse.llm.line_dedup import deduplicated_lines
from cratehouse.llm.mixing import source_mixture
from cratehouse.llm.quality import quality_scores
from cratehouse.llm.secret_scan import secret_findings
from cratehouse.llm.sharding import shuffled_shards
from cratehouse.llm.substring_dedup import deduplicated_passages
from cratehouse.llm.token_counts import document_token_counts

JOBS = {
    job.__name__: job
    for job in (
        benchmark_contamination,
        changed_paragraphs,
        deduplicated_lines,
        deduplicated_passages,
        document_token_counts,
        near_duplicate_classes,
        quality_scores,
        secret_findings,
        shuffled_shards,
        source_mixture,
    )
}

if __name__ == "__main__":
    cli.main(jobs=JOBS)
