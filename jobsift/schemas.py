"""Schemas for parsed records, the staging table and nested labels."""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
TEXTS = ArrayType(TEXT)
INT = IntegerType()
BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def struct(**fields: DataType) -> StructType:
    """Build a StructType of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def merge_structs(*schemas: StructType) -> StructType:
    """Concatenate the fields of several schemas into one StructType."""
    return StructType([field for schema in schemas for field in schema])


# Column names and descriptions for a parsed posting page, in schema order.
_RECORD_DESCRIPTIONS = {
    "job_id": "The board's id of the posting, read from its link",
    "job_title": "Title as the employer wrote it",
    "company_name": "Name of the employer",
    "location": "City, region and country, or fewer of them",
    "employment_type": "Full-time, part-time and so on",
    "experience_level": "Career level as the board states it",
    "workplace_type": "Remote, hybrid or on-site",
    "applicant_count": "The board's wording of how many have applied",
    "reposted_info": "Age or date of the posting as the board shows it",
    "skills_summary": "The board's note on matching skills",
    "application_type": "Text of the apply button",
    "job_description": "Whole description, one line per piece of text",
    "job_link": "Address of the posting",
    "company_logo_url": "Address of the employer's logo",
    "source_file": "Name of the saved page that the record came from",
}
RECORD_COLUMNS = tuple(_RECORD_DESCRIPTIONS)
RECORD_SCHEMA = struct(**dict.fromkeys(RECORD_COLUMNS, TEXT))

STAGING_KEY = ("job_id", "ingestion_date")
STAGING_SCHEMA = StructType(
    [
        StructField(name, TEXT, metadata={"comment": comment})
        for name, comment in _RECORD_DESCRIPTIONS.items()
    ]
    + [
        StructField(
            "ingestion_date",
            DATE,
            metadata={"comment": "UTC day on which the page was scraped"},
        )
    ]
)
STAGING_COLUMNS = tuple(STAGING_SCHEMA.names)

# Label fields that the model is asked to extract from a job description, in schema order.
LABEL_TEMPLATE = struct(
    job_summary=struct(
        role_title=TEXT,
        role_objective=TEXT,
        role_seniority=TEXT,
        visa_sponsorship=BOOLEAN,
    ),
    company_information=struct(company_type=TEXT, company_values_keywords=TEXTS),
    location_and_work_model=struct(
        specification_level=TEXT, remote_status=TEXT, flexibility=TEXTS, locations=TEXTS
    ),
    required_qualifications=struct(
        experience_years_min=BIGINT,
        experience_years_max=BIGINT,
        experience_description=TEXT,
        education_requirements=TEXT,
        technical_skills=struct(
            programming_languages=struct(
                general_purpose=TEXTS,
                scripting_frontend=TEXTS,
                query=TEXTS,
                data_ml_libs=TEXTS,
                platform_runtime=TEXTS,
                configuration=TEXTS,
                other_specialized=TEXTS,
            ),
            cloud_services_tools=TEXTS,
            cloud_platforms=TEXTS,
            database_technologies=TEXTS,
            data_architecture_concepts=struct(
                data_modeling=TEXTS,
                data_storage_paradigms=TEXTS,
                etl_elt_pipelines=TEXTS,
                data_governance_quality=TEXTS,
                architecture_patterns=TEXTS,
                big_data_concepts=TEXTS,
                cloud_data_architecture=TEXTS,
                ml_ai_data_concepts=TEXTS,
                core_principles_optimization=TEXTS,
            ),
            etl_integration_tools=TEXTS,
            data_visualization_bi_tools=TEXTS,
            devops_mlops_ci_cd_tools=TEXTS,
            orchestration_workflow_tools=TEXTS,
            other_tools=TEXTS,
        ),
        methodologies_practices=TEXTS,
        soft_skills_keywords=TEXTS,
    ),
    preferred_qualifications=struct(skills_keywords=TEXTS, other_notes=TEXT),
    role_context=struct(
        collaboration_with=TEXTS,
        team_structure=TEXT,
        project_scope=TEXT,
        key_responsibilities=TEXTS,
    ),
    benefits=struct(
        training_development=TEXT,
        learning_platforms=TEXTS,
        paid_time_off_days=BIGINT,
        other_benefits_keywords=TEXTS,
    ),
)
LABEL_SECTIONS = tuple(LABEL_TEMPLATE.names)
LABEL_SCHEMA = merge_structs(struct(job_id=TEXT), LABEL_TEMPLATE)


@dataclass(frozen=True)
class Leaf:
    """A scalar or array field of the label schema. Leaf names are unique."""

    name: str
    path: str
    data_type: DataType

    @property
    def is_list(self) -> bool:
        return isinstance(self.data_type, ArrayType)


def _leaves(schema: StructType, prefix: str = "") -> Iterator[Leaf]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from _leaves(field.dataType, f"{prefix}{field.name}.")
        else:
            yield Leaf(field.name, prefix + field.name, field.dataType)


LEAVES = tuple(_leaves(LABEL_TEMPLATE))
LEAF_BY_NAME = {leaf.name: leaf for leaf in LEAVES}
SKILL_LISTS = tuple(leaf for leaf in LEAVES if ".technical_skills." in leaf.path)
