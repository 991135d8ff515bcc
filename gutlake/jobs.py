"""Registry of batch jobs, keyed by name. Each job takes ``(spark, source)`` and returns rows."""

from gutlake.ecology import composition, dendrogram, distances, diversity, ordination
from gutlake.models import communities, expression, factors, mixed, prediction
from gutlake.networks import (
    compositional,
    cooccurrence,
    duplicates,
    neighbours,
    projects,
)
from gutlake.plans import steps, views
from gutlake.publishing import (
    all_projects,
    backfill,
    copies,
    definitions,
    lasting,
    reports,
    standing,
    withdrawal,
)
from gutlake.quality import assays, datasets, drift, integrity, sequencing, vocabulary
from gutlake.sources import scans
from gutlake.trials import benchmarks, correlation, pets, pooling, resampled, treatments

JOBS_BY_AREA = {
    "Publishing": (
        standing.publish_prod_full_data,
        standing.publish_pets_full_data,
        standing.publish_prod_otu_matrix,
        standing.publish_pets_otu_matrix,
        all_projects.prod_full_data_all_projects,
        all_projects.pets_full_data_all_projects,
        all_projects.pets_full_data_strict,
        all_projects.prod_otu_cells_all_projects,
        all_projects.pets_otu_cells_all_projects,
        all_projects.pets_otu_cells_strict,
        backfill.backfill_otu_matrices,
        backfill.backfill_pets_otu_matrices,
        copies.ingest_warehouse_tables,
        copies.export_gene_expression_csv,
        definitions.otu_matrix_catalog,
        reports.query_published_treatments,
        lasting.publish_lasting_catalog,
        withdrawal.withdraw_client_data,
    ),
    "Tables": (
        scans.scan_projects,
        scans.scan_kits_prod,
        scans.scan_kits_pets,
        scans.scan_animals_prod,
        scans.scan_animals_pets,
        scans.scan_microbiome,
        scans.scan_histo,
        scans.scan_geneexpression,
        scans.scan_otucount,
        scans.scan_taxonomy,
    ),
    "Views": (
        views.prod_full_data,
        views.pets_full_data,
        views.otu_site_matrix,
        views.gene_panel_wide,
        views.all_genes_wide,
        views.all_scores_wide,
        views.histo_measurement_lists,
        views.gene_rows_backfilled,
        views.match_microbiome_genes_by_site,
        views.cohort_roster_by_kit,
    ),
    "Intermediate steps": (
        steps.project_kits,
        steps.project_animals,
        steps.project_pets,
        steps.animals_with_kits,
        steps.cohort_assay_rows,
        steps.agreed_sample_attributes,
        steps.sample_keys,
        steps.sequenced_pet_visits,
        steps.well_formed_counts,
        steps.cohort_counts,
        steps.counts_with_taxonomy,
    ),
    "Data quality": (
        integrity.conflicting_keys,
        integrity.orphan_references,
        assays.assay_samples_lost,
        assays.assay_attribute_conflicts,
        assays.measure_label_audit,
        assays.panel_completeness,
        sequencing.quarantine_otu_counts,
        sequencing.rerun_concordance,
        sequencing.sequencing_run_quality,
        sequencing.reagent_contaminants,
        drift.reference_sample_drift,
        datasets.dataset_sample_mismatches,
        vocabulary.spelling_variants,
        vocabulary.taxonomy_conflicts,
    ),
    "Ecology": (
        composition.relative_abundance,
        composition.decontaminated_abundance,
        composition.taxon_rollup,
        composition.top_genera_by_project,
        composition.core_otus,
        diversity.alpha_diversity_from_counts,
        diversity.rarefaction_curves,
        diversity.rarefy_counts,
        diversity.approx_otu_richness,
        distances.bray_curtis_distances,
        ordination.principal_coordinates,
        dendrogram.sample_dendrogram,
    ),
    "Trials": (
        treatments.gene_fold_change,
        treatments.histo_by_treatment,
        treatments.differential_genus_abundance,
        pooling.treatment_meta_analysis,
        resampled.permanova_treatment,
        resampled.bootstrap_diversity_effect,
        correlation.gene_histo_correlation,
        correlation.genus_gene_correlation,
        pets.pet_community_turnover,
        pets.pet_diversity_over_time,
        benchmarks.diversity_percentile_benchmark,
        benchmarks.approx_reference_ranges,
        benchmarks.client_sample_volume,
    ),
    "Networks": (
        cooccurrence.otu_cooccurrence,
        cooccurrence.cooccurrence_modules,
        compositional.compositional_correlation_network,
        duplicates.near_duplicate_samples,
        neighbours.nearest_samples,
        projects.projects_linked_by_pets,
    ),
    "Models": (
        communities.community_types,
        communities.genus_principal_components,
        prediction.predict_sample_location,
        prediction.predict_microbiome_age,
        expression.plate_effects,
        expression.plate_corrected_readings,
        expression.impute_gene_readings,
        mixed.mixed_model_treatment_effects,
        factors.joint_assay_factors,
    ),
}

JOBS = {job.__name__: job for jobs in JOBS_BY_AREA.values() for job in jobs}
