"""Label field descriptions sent to the model in the response schema."""

FIELD_DESCRIPTIONS = {
    "job_summary": "What the job is.",
    "role_title": "The usual name of this occupation, without level, team or place.",
    "role_objective": "One sentence on what the person is hired to achieve.",
    "role_seniority": "The career level, as named in the text or implied by the experience asked for.",
    "visa_sponsorship": "True if a work visa is offered, false if it is ruled out, null if the text is silent.",
    "company_information": "Who is hiring.",
    "company_type": "The line of business that the employer earns its money in.",
    "company_values_keywords": "Short terms for the values and culture that the employer claims.",
    "location_and_work_model": "Where the work is done.",
    "specification_level": "Whether the text names any place or working arrangement at all.",
    "remote_status": "How much of the work is done away from an office.",
    "flexibility": "Freedoms over working hours that are offered.",
    "locations": "Every city, region or country in which the job can be done.",
    "required_qualifications": "What an applicant must bring. Things that are only a plus don't belong here.",
    "experience_years_min": "The fewest years of experience accepted, as a whole number.",
    "experience_years_max": "The upper end, if the years are given as a range.",
    "experience_description": "The text's own wording of the experience needed.",
    "education_requirements": "The degree and subjects asked for.",
    "technical_skills": "Required technologies and techniques. List each once, where it fits best.",
    "programming_languages": "Languages, and the libraries used from them.",
    "general_purpose": "Languages in which whole applications are written.",
    "scripting_frontend": "Shell languages, and the languages and frameworks of user interfaces.",
    "query": "Languages for querying data, dialects included.",
    "data_ml_libs": "Libraries for processing data and for machine learning.",
    "platform_runtime": "Runtimes on which programs execute.",
    "configuration": "Languages in which settings are written.",
    "other_specialized": "Languages for one niche that fit no other list.",
    "cloud_services_tools": "Single managed products of a cloud provider.",
    "cloud_platforms": "Cloud providers and hosted data platforms as a whole.",
    "database_technologies": "Database systems and kinds of database.",
    "data_architecture_concepts": "Ideas and techniques that are not tied to a product.",
    "data_modeling": "Ways of designing schemas and models.",
    "data_storage_paradigms": "Ways of organising stored data, such as warehouses and lakes.",
    "etl_elt_pipelines": "Techniques for moving and transforming data.",
    "data_governance_quality": "Ways of keeping data correct, documented, secure and lawful.",
    "architecture_patterns": "Named designs for whole systems.",
    "big_data_concepts": "Techniques for data that is too large or too fast for one machine.",
    "cloud_data_architecture": "Designs for data systems that run in a cloud.",
    "ml_ai_data_concepts": "Techniques for supplying, training and running models.",
    "core_principles_optimization": "Basic principles of good data systems, and ways of tuning them.",
    "etl_integration_tools": "Products that load, transform or connect data.",
    "data_visualization_bi_tools": "Products for reports and dashboards.",
    "devops_mlops_ci_cd_tools": "Products for versioning, building, deploying and monitoring code and models.",
    "orchestration_workflow_tools": "Products that schedule and chain jobs.",
    "other_tools": "Required products that fit no other list.",
    "methodologies_practices": "Ways of working that the team follows.",
    "soft_skills_keywords": "Short terms for the personal qualities asked for.",
    "preferred_qualifications": "What is welcome but not required.",
    "skills_keywords": "Skills and tools that count as a plus.",
    "other_notes": "Any further advantage, in the text's words.",
    "role_context": "The daily work.",
    "collaboration_with": "The roles and teams that the person works with.",
    "team_structure": "The team's size and make-up, and whom the person reports to.",
    "project_scope": "The kind and reach of the projects.",
    "key_responsibilities": "The main duties, one short phrase each.",
    "benefits": "What the employer offers besides pay.",
    "training_development": "Support for learning, such as courses, budgets or mentoring.",
    "learning_platforms": "Named learning services to which access is given.",
    "paid_time_off_days": "Days of paid leave in a year, as a whole number.",
    "other_benefits_keywords": "Short terms for all further perks.",
}
