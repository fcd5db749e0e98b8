"""Strict schema validation for learning management system (LMS) API pages."""

import re

from tests.brute_force.values import parse_iso_timestamp


def _parse_field_types(spec):
    return {
        key: type_name or "text"
        for key, _, type_name in (field.partition(":") for field in spec.split())
    }


SCHEMAS = {
    "duration": _parse_field_types("years:count months:count days:count hours:count"),
    "course": _parse_field_types(
        """id courseType name description notes:any externalId:any accessDate:any expireType:int
        expireDuration:duration expiryDate:any activeStatus:int tagIds:text[] resourceIds:text[]
        editorIds:text[] prices:any[] competencyDefinitionIds:text[] prerequisiteCourseIds:text[]
        postEnrollmentCourseIds:text[] allowCourseEvaluation:bool categoryId certificateUrl:text?
        audience:any goals:any vendor:any companyCost:any learnerCost:any companyTime:any
        learnerTime:any dateEdited:time dateAdded:time"""
    ),
    "enrollment": _parse_field_types(
        """id courseId courseName progress:number score:number status:int dateCompleted:time?
        dateExpires:time? fullName jobTitle courseVersionId:any userId
        acceptedTermsAndConditions:bool timeSpent dateStarted:time enrollmentKeyId:any
        certificateId:text? credits:any isActive:bool dateDue:time? dateEdited:time
        dateAdded:time"""
    ),
}
PAGINATION_FIELDS = "totalItems:count returnedItems:count limit:positive offset:count"
SCHEMAS["course_catalog"] = _parse_field_types(f"{PAGINATION_FIELDS} courses:course[]")
SCHEMAS["learning_history"] = _parse_field_types(
    f"{PAGINATION_FIELDS} enrollments:enrollment[]"
)
LIST_KEYS = {"course_catalog": "courses", "learning_history": "enrollments"}


def to_snake_case(key):
    return re.sub("([A-Z])", r"_\1", key).lower()


def resolve_field_name(record, key):
    return key if key in record else to_snake_case(key)


def get_field(record, key):
    return record[resolve_field_name(record, key)]


def _validate_scalar(value, type_name):
    if type_name in ("text", "time"):
        if type(value) is not str:
            return "string_type"
        return (
            "value_error"
            if type_name == "time" and not parse_iso_timestamp(value)
            else None
        )
    if type_name == "number":
        return None if type(value) in (int, float) else "float_type"
    if type_name == "bool":
        return None if type(value) is bool else "bool_type"
    if type(value) is not int:
        return "int_type"
    if type_name == "count" and value < 0:
        return "greater_than_equal"
    return "greater_than" if type_name == "positive" and value <= 0 else None


def _iter_validation_errors(value, type_name, path):
    if type_name == "any" or type_name.endswith("?") and value is None:
        return
    if type_name.endswith("[]"):
        if type(value) is not list:
            yield path, "list_type"
            return
        for index, item in enumerate(value):
            yield from _iter_validation_errors(
                item, type_name[:-2], [*path, str(index)]
            )
    elif type_name in SCHEMAS:
        if type(value) is not dict:
            yield path, "model_type"
            return
        for key, field_type in SCHEMAS[type_name].items():
            if resolve_field_name(value, key) in value:
                yield from _iter_validation_errors(
                    get_field(value, key), field_type, [*path, key]
                )
            else:
                yield [*path, key], "missing"
    elif error := _validate_scalar(value, type_name.rstrip("?")):
        yield path, error


def violations(document, data_domain):
    errors = [
        (".".join(path), error)
        for path, error in _iter_validation_errors(document, data_domain, [])
    ]
    if errors:
        return errors
    returned = get_field(document, "returnedItems")
    total = get_field(document, "totalItems")
    return (
        []
        if len(document[LIST_KEYS[data_domain]]) == returned <= total
        else [("", "value_error")]
    )


def find_extra_field_paths(value, type_name, prefix=""):
    if type_name.endswith("[]"):
        for index, item in enumerate(value):
            yield from find_extra_field_paths(item, type_name[:-2], f"{prefix}{index}.")
    elif type_name in SCHEMAS:
        known_fields = {resolve_field_name(value, key) for key in SCHEMAS[type_name]}
        yield from (prefix + key for key in value if key not in known_fields)
        for key, field_type in SCHEMAS[type_name].items():
            yield from find_extra_field_paths(
                get_field(value, key), field_type, f"{prefix}{key}."
            )
