"""Tests for the product directory, department and dish category tables, and report product matching."""

from tests.support.plain_reading import (
    latest_report_rows,
    entity,
    field,
    parse_flag,
    objects,
    read_dataset_polls,
    report_rows,
    text,
)
from tests.support.results import (
    assert_rows_equal,
    group_rows,
    collect_rows,
    stored,
    total,
)
from tillhouse.ingest import queries
from tillhouse.ingest.catalog import CATALOG_FEED, DISH_CATEGORIES, load_dish_categories
from tillhouse.ingest.polls import read_polls
from tillhouse.ingest.products import PRODUCT_ORIGINS, load_product_directory
from tillhouse.ingest.report_marts import (
    DEPARTMENTS,
    REPORTED_DAILY_SALES,
    load_departments,
)
from tillhouse.sources.tables import PRODUCTS


def catalog_dishes(data_dir):
    for poll in read_dataset_polls(data_dir, "nomenclature"):
        categories = objects(field(poll["body"], "productCategories"))
        category_names = {
            text(entry.get("id")): text(entry.get("name"))
            for entry in categories
            if text(entry.get("id"))
        }
        for dish in objects(field(poll["body"], "products")):
            if text(dish.get("id")) and dish.get("type") == "Dish":
                category_id = text(field(dish, "productCategoryId", "parentGroup"))
                yield dish, entity(category_id, "category"), text(
                    dish.get("categoryName")
                ) or category_names.get(category_id, "")


def expected_products(data_dir):
    products = {
        row["product_id"]: row | {"origin": "stored"}
        for row in stored(data_dir, PRODUCTS)
    }

    def merge(product_id, origin, updates, **optional_updates):
        defaults = {
            "product_id": product_id,
            "origin": origin,
            "is_active": True,
            "is_deleted": False,
        }
        defaults |= {
            "category_name": "",
            "sku": None if origin == "server_olap" else "",
        }
        non_empty_updates = {
            name: text(value) for name, value in optional_updates.items() if text(value)
        }
        products.setdefault(product_id, defaults).update(updates | non_empty_updates)

    for dish, _, category_name in catalog_dishes(data_dir):
        product_id, is_deleted = entity(dish["id"], "product"), parse_flag(
            dish.get("isDeleted")
        )
        name_fields = {
            "product_name": text(dish.get("name")) or product_id,
            "category_name": category_name,
        }
        status_fields = {"is_deleted": is_deleted, "is_active": not is_deleted}
        merge(
            product_id,
            "cloud",
            name_fields | status_fields,
            sku=field(dish, "sku", "article"),
        )
    for poll in read_dataset_polls(data_dir, "external_menus"):
        for section in objects(field(poll["body"], "itemCategories")):
            for item in objects(section.get("items")):
                if product_id := entity(field(item, "itemId", "id", "sku"), "product"):
                    name = text(item.get("name")) or text(item.get("sku")) or product_id
                    updates = {
                        "product_name": name,
                        "is_deleted": False,
                        "is_active": not parse_flag(item.get("isHidden")),
                    }
                    merge(
                        product_id,
                        "cloud_menu",
                        updates,
                        sku=item.get("sku"),
                        category_name=section.get("name"),
                    )
    for row in report_rows(data_dir, "SALES_PRODUCT"):
        merge(
            row["label"],
            "server_olap",
            {"product_name": row["product_name"]},
            category_name=row["category_name"],
        )
    return products.values()


def test_product_directory_merges_all_sources(spark, tables):
    assert_rows_equal(
        queries.sync_product_directory(spark, tables), expected_products(tables)
    )


def test_product_directory_load_is_idempotent(warehouse):
    def load_and_read_directory():
        load_product_directory(warehouse, read_polls(warehouse))
        return (
            warehouse.read(PRODUCTS)
            .select(*PRODUCTS.columns)
            .join(warehouse.read(PRODUCT_ORIGINS), "product_id")
        )

    assert_rows_equal(
        collect_rows(load_and_read_directory()), load_and_read_directory()
    )


def test_loads_departments_and_dish_categories(warehouse, awkward):
    load_departments(warehouse, REPORTED_DAILY_SALES.feed.parse(read_polls(warehouse)))
    expected_departments = []
    for rows in group_rows(
        report_rows(awkward, "SALES_DAILY"), *DEPARTMENTS.key
    ).values():
        business_dates = [row["business_date"] for row in rows]
        expected_departments.append(
            rows[0]
            | {
                "first_business_date": min(business_dates),
                "last_business_date": max(business_dates),
            }
        )
    assert_rows_equal(warehouse.read(DEPARTMENTS), expected_departments)

    load_dish_categories(warehouse, CATALOG_FEED.parse(read_polls(warehouse)))
    expected_categories = {}
    for _, category_id, name in catalog_dishes(awkward):
        expected_categories[category_id] = name or expected_categories.get(
            category_id, ""
        )
    expected_categories.pop(None, None)
    assert (
        dict(
            warehouse.read(DISH_CATEGORIES)
            .select("category_id", "category_name")
            .collect()
        )
        == expected_categories
    )


def test_matches_report_products_to_directory(spark, tables):
    def normalize(name):
        return " ".join((name or "").lower().split())

    products, expected = stored(tables, PRODUCTS), []
    for (report_product_id,), rows in group_rows(
        latest_report_rows(tables, "SALES_PRODUCT"), "label"
    ).items():
        name, category = rows[-1]["dish_name"], rows[-1]["category_name"]
        name_matches = [
            product
            for product in products
            if normalize(name) and normalize(product["product_name"]) == normalize(name)
        ]
        matches_by_rule = {
            "id": [
                product
                for product in products
                if product["product_id"] == report_product_id
            ],
            "name_category": [
                product
                for product in name_matches
                if normalize(product["category_name"]) == normalize(category)
            ],
            "name": name_matches,
        }
        rule, matches = next(
            ((rule, matches) for rule, matches in matches_by_rule.items() if matches),
            ("none", []),
        )
        expected.append(
            {
                "report_product_id": report_product_id,
                "report_name": name,
                "report_category": category,
                "match_rule": rule,
                "candidates": len(matches),
                "product_id": matches[0]["product_id"] if len(matches) == 1 else None,
                "net_revenue": total(rows, "net_revenue"),
            }
        )
    assert_rows_equal(queries.match_report_products(spark, tables), expected)
