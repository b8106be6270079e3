"""Column lists of the complaint data model."""

#: The 16 source fields of a complaint record, in bulk-file order.
SOURCE_FILE_COLUMNS = [
    "product",
    "complaint_what_happened",
    "date_sent_to_company",
    "issue",
    "sub_product",
    "zip_code",
    "tags",
    "complaint_id",
    "timely",
    "company_response",
    "submitted_via",
    "company",
    "date_received",
    "state",
    "company_public_response",
    "sub_issue",
]

#: The same 16 fields in the order the jobs emit them.
SOURCE_COLUMNS = [
    "complaint_id",
    "date_received",
    "product",
    "sub_product",
    "issue",
    "sub_issue",
    "company",
    "state",
    "zip_code",
    "tags",
    "complaint_what_happened",
    "company_response",
    "company_public_response",
    "submitted_via",
    "date_sent_to_company",
    "timely",
]

#: A published snapshot row: the source fields plus where and when it was published.
FEED_COLUMNS = SOURCE_COLUMNS + ["source_file", "published_at"]

#: Fields the raw table declares as required.
REQUIRED_SOURCE_FIELDS = ["complaint_id", "product", "issue", "company", "date_received", "timely"]
