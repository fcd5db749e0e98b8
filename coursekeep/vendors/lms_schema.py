"""Strict schemas and validation for learning management system pages.

Every key is required, in camelCase or snake_case. Types are strict. Extra keys are allowed and
reported as schema drift. Results contain only paths and types, because values may be personal data.

Validating every value of every record is slow and rarely finds errors. As a fast path, each schema
has a regex ``pattern`` for the usual serialization of a valid value. Matching JSON has no
violations or extra keys, so only non-matching pages are validated value by value.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F

from coursekeep.functions import json_values as js
from coursekeep.functions.common import bind_once
from coursekeep.functions.text import matches
from coursekeep.functions.times import ISO_TIME

# Each violation is formatted as ``location:error_type`` and prefixed with this separator.
SEPARATOR = ", "

# The object keys and array indices that locate a value.
Path = tuple[Column, ...]


@dataclass(frozen=True)
class ScalarSchema:
    """Schema for a value of the given JSON types (any type if empty), with an optional check."""

    pattern: str
    types: tuple[str, ...] = ()
    type_error: str | None = None
    test: Callable[[Column], Column] | None = None
    test_error: str | None = None

    def or_null(self) -> ScalarSchema:
        return replace(
            self, pattern=f"null|{self.pattern}", types=(*self.types, "null")
        )

    def violations(self, value: Column, path: Path) -> Column:
        error = F.when(value.isNull(), "missing")
        if self.types:
            error = error.when(~js.has_type(value, *self.types), self.type_error)
        if self.test:
            error = error.when(~self.test(value), self.test_error)
        return _violation(path, error)

    def extra_keys(self, value: Column, path: Path) -> list[Column]:
        return []


@dataclass(frozen=True)
class ArraySchema:
    """Schema for an array whose elements all conform to the same schema."""

    element: ScalarSchema | ObjectSchema

    @property
    def pattern(self) -> str:
        return rf"\[\s*+(?:(?>{self.element.pattern})[\s,]*+)*+\]"

    def violations(self, value: Column, path: Path) -> Column:
        element_violations = F.transform(
            js.elements(value),
            lambda item, index: self.element.violations(item, (*path, index)),
        )
        return F.coalesce(
            F.array_join(element_violations, ""),
            _missing_or_type_violation("list_type", value, path),
        )

    def extra_keys(self, value: Column, path: Path) -> list[Column]:
        if isinstance(self.element, ScalarSchema):
            return []
        element_extra_paths = F.transform(
            js.elements(value),
            lambda item, index: F.concat(
                *self.element.extra_keys(item, (*path, index))
            ),
        )
        return [F.flatten(element_extra_paths)]


@dataclass(frozen=True)
class ObjectSchema:
    """Schema for an object with required keys."""

    keys: Mapping[str, ScalarSchema | ArraySchema | ObjectSchema]

    @property
    def pattern(self) -> str:
        pairs = (
            rf'"{key}":\s*+(?>{schema.pattern})[\s,]*+'
            for key, schema in self.keys.items()
        )
        return rf"\{{\s*+{''.join(pairs)}\}}"

    def violations(self, value: Column, path: Path) -> Column:
        def validate_struct(struct: Column) -> Column:
            field_violations = (
                schema.violations(
                    F.coalesce(*(struct[name] for name in key_aliases(key))),
                    (*path, F.lit(key)),
                )
                for key, schema in self.keys.items()
            )
            object_violation = _missing_or_type_violation("model_type", value, path)
            return F.when(struct.isNull(), object_violation).otherwise(
                F.concat_ws("", *field_violations)
            )

        struct_type = js.shape(name for key in self.keys for name in key_aliases(key))
        return bind_once(js.get_field(value, as_type=struct_type), validate_struct)

    def extra_keys(self, value: Column, path: Path) -> list[Column]:
        """Return arrays of paths to the keys of a valid object that the schema does not use."""

        def find_extra_keys(actual_keys: Column) -> Column:
            expected_keys = F.zip_with(
                F.lit(list(self.keys)),
                F.lit([key_aliases(key)[-1] for key in self.keys]),
                lambda camel, snake: F.when(
                    F.array_contains(actual_keys, camel), camel
                ).otherwise(snake),
            )
            has_extra_keys = F.size(actual_keys) > len(self.keys)
            return F.when(
                has_extra_keys, F.array_except(actual_keys, expected_keys)
            ).otherwise(F.array())

        extra_names = bind_once(
            F.map_keys(js.as_map(value, js.SKIP_PARSE_TYPE)), find_extra_keys
        )
        extra_paths = [
            F.transform(extra_names, lambda name: F.concat_ws(".", *path, name))
        ]
        for key, schema in self.keys.items():
            if not isinstance(schema, ScalarSchema):
                extra_paths += schema.extra_keys(
                    get_aliased_member(value, key), (*path, F.lit(key))
                )
        return extra_paths


def key_aliases(key: str) -> tuple[str, ...]:
    """Return a camelCase key, followed by its snake_case alias if different."""
    snake_key = re.sub("[A-Z]", lambda match: "_" + match[0].lower(), key)
    return (key,) if snake_key == key else (key, snake_key)


def get_aliased_member(value: Column, key: str) -> Column:
    """Return an object's value for either alias of a key; camelCase takes precedence."""
    return F.coalesce(*(js.get_field(value, name) for name in key_aliases(key)))


def _violation(path: Path, error: Column) -> Column:
    return F.concat(F.lit(SEPARATOR), F.concat_ws(".", *path), F.lit(":"), error)


def _missing_or_type_violation(type_error: str, value: Column, path: Path) -> Column:
    return _violation(path, F.when(value.isNull(), "missing").otherwise(type_error))


def _integer_at_least(minimum: int, pattern: str, error: str) -> ScalarSchema:
    def meets_minimum(value: Column) -> Column:
        return value.try_cast("bigint") >= minimum

    return replace(INTEGER, pattern=pattern, test=meets_minimum, test_error=error)


def _is_time(value: Column) -> Column:
    return matches(value.try_cast("string"), ISO_TIME)


# These patterns only run on valid JSON, so they need not reject malformed strings or numbers.
TEXT = ScalarSchema(r'"[^"\\]*+(?:\\.[^"\\]*+)*+"', ("string",), "string_type")
INTEGER = ScalarSchema("-?[0-9]{1,18}+(?![0-9])", ("integer",), "int_type")
NUMBER = ScalarSchema("[-0-9][-+.eE0-9]*+", ("integer", "float"), "float_type")
BOOLEAN = ScalarSchema("true|false", ("boolean",), "bool_type")
NON_NEGATIVE_INTEGER = _integer_at_least(
    0, f"(?!-){INTEGER.pattern}", "greater_than_equal"
)
POSITIVE_INTEGER = _integer_at_least(1, f"(?![-0]){INTEGER.pattern}", "greater_than")
TIME = replace(TEXT, pattern=f'"{ISO_TIME}"', test=_is_time, test_error="value_error")
_FLAT_CONTAINER = rf'[\[{{](?:[^"\[\]{{}}]++|{TEXT.pattern})*+[\]}}]'
ANY_VALUE = ScalarSchema(
    f"null|{TEXT.pattern}|{NUMBER.pattern}|{BOOLEAN.pattern}|{_FLAT_CONTAINER}"
)

# Course and enrollment schemas. Key order determines the order in which violations are reported.
COURSE = ObjectSchema(
    {
        "id": TEXT,
        "courseType": TEXT,
        "name": TEXT,
        "description": TEXT,
        "notes": ANY_VALUE,
        "externalId": ANY_VALUE,
        "accessDate": ANY_VALUE,
        "expireType": INTEGER,
        "expireDuration": ObjectSchema(
            dict.fromkeys(("years", "months", "days", "hours"), NON_NEGATIVE_INTEGER)
        ),
        "expiryDate": ANY_VALUE,
        "activeStatus": INTEGER,
        "tagIds": ArraySchema(TEXT),
        "resourceIds": ArraySchema(TEXT),
        "editorIds": ArraySchema(TEXT),
        "prices": ArraySchema(ANY_VALUE),
        "competencyDefinitionIds": ArraySchema(TEXT),
        "prerequisiteCourseIds": ArraySchema(TEXT),
        "postEnrollmentCourseIds": ArraySchema(TEXT),
        "allowCourseEvaluation": BOOLEAN,
        "categoryId": TEXT,
        "certificateUrl": TEXT.or_null(),
        "audience": ANY_VALUE,
        "goals": ANY_VALUE,
        "vendor": ANY_VALUE,
        "companyCost": ANY_VALUE,
        "learnerCost": ANY_VALUE,
        "companyTime": ANY_VALUE,
        "learnerTime": ANY_VALUE,
        "dateEdited": TIME,
        "dateAdded": TIME,
    }
)
ENROLLMENT = ObjectSchema(
    {
        "id": TEXT,
        "courseId": TEXT,
        "courseName": TEXT,
        "progress": NUMBER,
        "score": NUMBER,
        "status": INTEGER,
        "dateCompleted": TIME.or_null(),
        "dateExpires": TIME.or_null(),
        "fullName": TEXT,
        "jobTitle": TEXT,
        "courseVersionId": ANY_VALUE,
        "userId": TEXT,
        "acceptedTermsAndConditions": BOOLEAN,
        "timeSpent": TEXT,
        "dateStarted": TIME,
        "enrollmentKeyId": ANY_VALUE,
        "certificateId": TEXT.or_null(),
        "credits": ANY_VALUE,
        "isActive": BOOLEAN,
        "dateDue": TIME.or_null(),
        "dateEdited": TIME,
        "dateAdded": TIME,
    }
)
_PAGE_COUNTS = {
    "totalItems": NON_NEGATIVE_INTEGER,
    "returnedItems": NON_NEGATIVE_INTEGER,
    "limit": POSITIVE_INTEGER,
    "offset": NON_NEGATIVE_INTEGER,
}
COURSE_PAGE = ObjectSchema({**_PAGE_COUNTS, "courses": ArraySchema(COURSE)})
ENROLLMENT_PAGE = ObjectSchema({**_PAGE_COUNTS, "enrollments": ArraySchema(ENROLLMENT)})
